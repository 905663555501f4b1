"""Cluster near-duplicate documents using Order MinHash buckets and banded alignment.

A cluster (the `class` column) is a connected component of the similarity graph. Similar texts that share
a bucket always end up in the same cluster. Buckets are neither capped nor expanded into all pairs:

1. Texts with identical words are deduplicated into one node.
2. Each node is aligned with a few pivots: the nodes that most often have the smallest id in its buckets.
   This clusters any number of copies with only a few alignments per member.
3. Nodes in buckets that still span several clusters are regrouped by their rarest shingles, a prefix
   filter that never separates similar texts. This filters out boilerplate, which is never rare, and
   puts each text in a few small groups instead of one large bucket per band.
4. Each group is searched exhaustively, in cells of bounded size. A cell returns only the edges that
   merge clusters, and a group's main cluster is never compared with itself.

Every step is materialized to shared storage, so losing an executor only loses its running tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted
from lendmart.llm.batches import (
    to_bytes_list,
    to_list_array,
    to_str_list,
    map_batches,
    map_column,
    slice_batches,
)
from lendmart.llm.order_minhash import (
    OrderMinHash,
    are_similar,
    find_spanning_pairs,
    select_rarest_shingles,
    hash_words,
)
from lendmart.llm.salting import (
    explode_salts,
    with_salt,
    salt_bitmask,
    with_group_aggregates,
)
from lendmart.operators.components import connected_components
from lendmart.runtime import materialize, materialize_with_count

SIMILARITY_THRESHOLD = 0.8
PIVOTS = 4

# A comparison cell holds two slices of a group, each limited to roughly this many words or texts.
SLICE_WORDS = 500_000
SLICE_TEXTS = 500

HAS_MULTIPLE_CLASSES_SQL = "min(class) < max(class) AS mixed"


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = SIMILARITY_THRESHOLD,
    sketch: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return each row's integer id, `class_id` (the smallest id in its cluster) and `kept` flag.

    Matching ignores case and whitespace differences. Null, empty and blank texts form one cluster, and
    a text shorter than a shingle only matches identical words. Duplicate rows are each reported.
    Rows that share an id count as one document, so their texts may end up in one cluster. Rows with
    a null id are not compared: they are kept, with a null `class_id`. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = documents.selectExpr(
        f"bigint({quoted(id_column)}) AS node", f"{quoted(text_column)} AS text"
    )
    sketches = materialize(_compute_sketches(texts, sketch), "sketches")
    valid_sketches = sketches.filter("node IS NOT NULL")

    nodes = valid_sketches.groupBy("digest").agg(
        F.min("node").alias("node"), F.first("buckets").alias("buckets")
    )
    bucket_entries = nodes.selectExpr("explode(buckets) AS bucket", "node")
    members = with_group_aggregates(
        bucket_entries,
        "bucket",
        "node",
        "min(node) AS first",
        "count(*) AS size",
        having="size > 1",
    )
    clusters = _cluster_nodes(
        materialize(members.drop("size"), "members"), texts, threshold, sketch
    )

    salted_digests = with_salt(valid_sketches.select("digest", "node"), "node")
    unique_digests = salted_digests.groupBy("digest").agg(
        F.min("node").alias("node"), salt_bitmask()
    )
    digest_clusters = unique_digests.join(clusters, "node", "left").selectExpr(
        "digest", "salts", "coalesce(class, node) AS class_id"
    )
    null_id_rows = sketches.filter("node IS NULL").selectExpr(
        "node", "node AS class_id"
    )
    return (
        salted_digests.join(explode_salts(digest_clusters), ["digest", "salt"])
        .select("node", "class_id")
        .union(null_id_rows)
        .select(
            F.col("node").alias(id_column),
            "class_id",
            F.expr("node <=> class_id AS kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = SIMILARITY_THRESHOLD,
    sketch: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps (one id per cluster), with all their columns."""
    assignments = find_near_duplicates(
        documents, id_column, text_column, threshold, sketch
    ).toDF("id", "class_id", "kept")
    duplicate_ids = materialize(assignments.filter("NOT kept").select("id"), "dropped")
    return documents.join(
        duplicate_ids, documents[quoted(id_column)] == duplicate_ids["id"], "anti"
    )


def _cluster_nodes(
    members: DataFrame, texts: DataFrame, threshold: float, sketch: OrderMinHash
) -> DataFrame:
    """Label each node that shares a bucket with the smallest node in its connected component, as `class`."""
    words = materialize(
        _words(texts.join(members.select("node").distinct(), "node", "semi")), "words"
    )
    pivot_components = connected_components(
        _find_pivot_edges(members, words, threshold, sketch)
    )
    clusters = members.select("node").distinct().join(pivot_components, "node", "left")
    clusters = materialize(
        clusters.selectExpr("node", "coalesce(component, node) AS class"), "classes"
    )

    mixed_buckets = with_group_aggregates(
        members.join(clusters, "node"),
        "bucket",
        "node",
        HAS_MULTIPLE_CLASSES_SQL,
        having="mixed",
    )
    unresolved, unresolved_count = materialize_with_count(
        mixed_buckets.select("node", "class").distinct(), "unsettled"
    )
    if unresolved_count:
        words = materialize(words.join(unresolved, "node"), "words")
        cells = _assign_comparison_cells(
            _group_by_rare_shingles(words, threshold, sketch), words.drop("class")
        )
        clusters = _merge_classes(clusters, _cell_links(cells, threshold, sketch))
    with_min_node = with_group_aggregates(
        clusters, "class", "node", "min(node) AS smallest"
    )
    return with_min_node.selectExpr("node", "smallest AS class")


def _assign_comparison_cells(members: DataFrame, words: DataFrame) -> DataFrame:
    """Add each member's `words` and `slice`, and replicate it to every cell (`low`, `high`) that includes its slice.

    A group that fits in one slice is a single cell. Otherwise the main cluster's slices are numbered
    last, and only cells with at least one slice outside the main cluster are generated.
    """
    cost_expr = f"greatest(length, {SLICE_WORDS // SLICE_TEXTS})"
    agg_exprs = (
        HAS_MULTIPLE_CLASSES_SQL,
        f"sum({cost_expr}) AS whole",
        f"sum(IF(class = main, 0, {cost_expr})) AS others",
    )
    sliced = with_group_aggregates(
        members, "main", "node", *agg_exprs, having="mixed"
    ).selectExpr(
        "main",
        "node",
        "class",
        f"whole > {SLICE_WORDS} AS is_cut",
        "is_cut AND class = main AS is_main",
        f"IF(is_cut, ceil(others / {SLICE_WORDS}), 1) AS other_slices",
        f"IF(is_cut, ceil((whole - others) / {SLICE_WORDS}), 0) AS main_slices",
        "IF(is_main, other_slices + pmod(xxhash64(node), main_slices), pmod(xxhash64(node), other_slices)) AS slice",
    )
    partner_expr = "explode(sequence(0, other_slices + IF(is_main, 0, main_slices) - 1)) AS partner"
    return (
        materialize(sliced, "slices")
        .join(words, "node")
        .selectExpr("main", "class", "words", "slice", partner_expr)
        .selectExpr(
            "* EXCEPT (partner)",
            "least(slice, partner) AS low",
            "greatest(slice, partner) AS high",
        )
    )


def _cell_links(cells: DataFrame, threshold: float, sketch: OrderMinHash) -> DataFrame:
    """Return edges (`a`, `b`) between clusters, enough to connect all similar texts within each cell."""

    def find_edges(cell: pa.Table) -> pa.Table:
        cluster_ids = cell["class"].to_numpy()
        slice_ids = cell["slice"].to_numpy()
        texts = _unpack_word_hashes(cell["words"])
        side_masks = (slice_ids == cell[side][0].as_py() for side in ("low", "high"))
        a, b = cluster_ids[
            find_spanning_pairs(texts, cluster_ids, *side_masks, threshold, sketch)
        ].T
        return pa.table({"a": a, "b": b})

    return cells.groupBy("main", "low", "high").applyInArrow(
        find_edges, "a long, b long"
    )


def _merge_classes(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).toDF("class", "merged")
    clusters = with_salt(clusters, "node")
    cluster_mapping = explode_salts(
        clusters.groupBy("class").agg(salt_bitmask()).join(components, "class")
    )
    merged = clusters.join(cluster_mapping, ["class", "salt"], "left").selectExpr(
        "node", "coalesce(merged, class) AS class"
    )
    return materialize(merged, "classes")


def _compute_sketches(texts: DataFrame, sketch: OrderMinHash) -> DataFrame:
    def sketch_texts(column: pa.Array) -> list[pa.Array]:
        words = [hash_words(text) for text in to_str_list(column)]
        digests = pa.array(
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in words], pa.binary()
        )
        return [
            digests,
            to_list_array(np.stack([sketch.buckets(hashes) for hashes in words])),
        ]

    return map_column(
        texts,
        "text",
        sketch_texts,
        "digest binary, buckets array<bigint>",
        keep=["node"],
    )


def _words(texts: DataFrame) -> DataFrame:
    def pack_word_hashes(column: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [hash_words(text).tobytes() for text in to_str_list(column)],
                pa.binary(),
            )
        ]

    return map_column(texts, "text", pack_word_hashes, "words binary", keep=["node"])


def _unpack_word_hashes(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint32) for value in to_bytes_list(words)]


def _find_pivot_edges(
    members: DataFrame, words: DataFrame, threshold: float, sketch: OrderMinHash
) -> DataFrame:
    """Return alignment-verified edges from node `a` to pivot `b`. A pivot must be first in 2 or more of a's buckets."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                _unpack_word_hashes(batch["words"]),
                _unpack_word_hashes(batch["pivot_words"]),
            )
            is_similar = [are_similar(a, b, threshold, sketch) for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    collisions_expr = "transform(array_distinct(firsts), pivot -> struct(-size(filter(firsts, x -> x = pivot)) AS n, pivot))"
    top_pivots_expr = f"explode(slice(array_sort(filter({collisions_expr}, met -> met.n < -1)), 1, {PIVOTS}).pivot) AS pivot"
    # A node has one bucket per band, which bounds the size of the collected list.
    pivot_candidates = (
        members.filter("first < node")
        .groupBy("node")
        .agg(F.collect_list("first").alias("firsts"))
    )
    pairs = with_salt(
        materialize(pivot_candidates.selectExpr("node", top_pivots_expr), "pairs"),
        "node",
    )
    pivots = (
        pairs.groupBy("pivot")
        .agg(salt_bitmask())
        .join(words.toDF("pivot", "pivot_words"), "pivot")
    )
    pairs_with_words = pairs.join(explode_salts(pivots), ["pivot", "salt"]).join(
        words, "node"
    )
    return map_batches(
        pairs_with_words.selectExpr("node AS a", "pivot AS b", "words", "pivot_words"),
        verify_pairs,
        "a long, b long",
    )


def _group_by_rare_shingles(
    words: DataFrame, threshold: float, sketch: OrderMinHash
) -> DataFrame:
    """Group nodes so that any two similar nodes from different clusters share at least one group.

    Nodes that select the same rare shingle are grouped under the highest-weight cluster among them,
    `main`. The many shingles of one passage, or of a large cluster, therefore produce a single group.
    """

    def select_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shared"):
            offsets = np.cumsum(batch["shared"].value_lengths().to_numpy())[:-1]
            fields = (
                np.split(field.to_numpy(), offsets)
                for field in batch["shared"].flatten().flatten()
            )
            rarest = [
                select_rarest_shingles(*row, threshold, sketch)
                for row in zip(batch["length"].to_pylist(), *fields)
            ]
            row_indices = np.repeat(
                np.arange(len(batch)), [len(shingles) for shingles in rarest]
            )
            yield batch.drop_columns("shared").take(row_indices).append_column(
                "shingle", pa.array(np.concatenate(rarest))
            )

    shared_shingles = with_group_aggregates(
        _explode_shingles(words, sketch),
        "shingle",
        "node",
        HAS_MULTIPLE_CLASSES_SQL,
        "count(*) AS count",
        having="mixed",
    )
    # The size of each collected list is bounded by the length of the node's text.
    shingle_lists = shared_shingles.groupBy("node", "class", "length", "version").agg(
        F.expr("collect_list(struct(place, shingle, count)) AS shared")
    )
    rare_shingles = map_batches(
        shingle_lists.drop("version"),
        select_shingles,
        "node long, class long, length long, shingle long",
    )
    weighted = with_group_aggregates(
        materialize(rare_shingles, "rarest"), "class", "node", "count(*) AS weight"
    )
    agg_exprs = (HAS_MULTIPLE_CLASSES_SQL, "max(struct(weight, class)).class AS main")
    grouped = with_group_aggregates(
        weighted, "shingle", "node", *agg_exprs, having="mixed"
    )
    return materialize(
        grouped.groupBy("main", "node", "class").agg(F.max("length").alias("length")),
        "groups",
    )


def _explode_shingles(words: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Return one row per shingle, with its position as `place`. `version` distinguishes texts that share a node."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            shingles = [
                sketch.shingles(text) for text in _unpack_word_hashes(batch["words"])
            ]
            sizes = [len(hashes) for hashes in shingles]
            repeated_rows = batch.drop_columns("words").take(
                np.repeat(np.arange(len(batch)), sizes)
            )
            positions = pa.array(
                np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])
            )
            hashes = pa.array(np.concatenate(shingles).view(np.int64))
            yield repeated_rows.append_column("place", positions).append_column(
                "shingle", hashes
            )

    texts = words.selectExpr(
        "node",
        "class",
        "length(words) DIV 4 AS length",
        "xxhash64(words) AS version",
        "words",
    )
    return map_batches(
        texts,
        explode_batches,
        "node long, class long, length long, version long, place int, shingle long",
    )
