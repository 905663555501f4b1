"""Ranked lexical search over a corpus: exact BM25 top-k retrieval using MaxScore with term-pair bounds.

The index is a table of posting lists, one per term and segment of a few thousand documents. It is
built without a shuffle, and the segment size bounds the list of even the most frequent term. A second
table holds intersection lists for the term pairs in a query log, with their joint score upper bounds.

Queries are hash-partitioned into blocks and joined to the posting lists of their terms. Each task ranks
one segment for one block, so neither the corpus nor the queries need to fit in memory. A sample of
segments is searched first, and its scores set thresholds that improve pruning in the remaining segments.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted
from lendmart.llm.batches import rebatch_by_size, map_batches, map_column, slice_batches
from lendmart.llm.maxscore import (
    IntersectionList,
    PostingList,
    intersection,
    find_top_documents,
)
from lendmart.llm.packing import encode_fixed_width, find_run_bounds
from lendmart.llm.salting import top_n_per_group
from lendmart.llm.words import TokenizedTexts, word_lists
from lendmart.runtime import materialize, materialize_with_count

SEGMENT_BYTES = 16 << 20
QUERY_TERMS_PER_BLOCK = 50_000

# Segment-local document numbers must fit in 16 bits.
DOCUMENTS_PER_SEGMENT = 1 << 16

# About one in this many segments is searched first to set the score thresholds.
SEGMENT_SAMPLING_DIVISOR = 8

# Sentinel term that never occurs in a text. Its row holds the segment's document ids.
DIRECTORY_KEY = b""


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores don't depend on summation order.

    Given N documents with L terms in total, a document of n terms has the length norm
    m = 100 - b + b * n * N // L. A term with frequency tf has the impact 10 ** 9 * tf // (1000 * tf + k1 * m),
    which is multiplied by the IDF weight floor(1000 * ln((2 * N + 2) / (2 * df + 1))) for document frequency df.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def dampings(
        self, lengths: np.ndarray, documents: int, total_terms: int
    ) -> np.ndarray:
        """Return the length normalization term k1 * m for each document length."""
        relative_lengths = [
            self.b_percent * length * documents // total_terms
            for length in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists (`lists`), the document count (`documents`) and optional term-pair intersection lists (`pairs`)."""

    lists: DataFrame
    documents: int
    pairs: DataFrame | None = None


def build_index(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    scoring: Bm25 = Bm25(),
) -> InvertedIndex:
    """Build a full-text inverted index. The input is scanned twice, since impacts need the mean document length.

    Terms are runs of digits, lower-cased ASCII letters and non-ASCII characters. Rows whose text is
    null or has no terms are skipped. Every other row is a document, including duplicate rows and rows
    with a null or duplicate id.
    """
    texts_df = documents.selectExpr(
        f"{quoted(id_column)} AS id", f"{quoted(text_column)} AS text"
    )
    lengths_df = map_column(
        texts_df,
        "text",
        lambda column: [pa.array(TokenizedTexts(column).counts)],
        "terms bigint",
        [],
    )
    num_documents, total_terms = lengths_df.agg(
        F.expr("count_if(terms > 0)"), F.sum("terms")
    ).first()
    segment_bytes = SEGMENT_BYTES

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for rows in rebatch_by_size(batches, "text", segment_bytes):
            for start in range(0, len(rows), DOCUMENTS_PER_SEGMENT):
                segment += 1
                yield from _build_posting_lists(
                    rows.slice(start, DOCUMENTS_PER_SEGMENT),
                    segment,
                    scoring,
                    num_documents,
                    total_terms,
                )

    ids_field = f"ids array<{dict(texts_df.dtypes)['id']}>"
    schema = f"segment bigint, term binary, size bigint, most bigint, documents binary, impacts binary, {ids_field}"
    return InvertedIndex(
        materialize(map_batches(texts_df, index_partition, schema), "postings"),
        num_documents,
    )


def with_intersection_lists(
    index: InvertedIndex,
    query_log: DataFrame,
    id_column: str = "item_id",
    text_column: str = "text",
) -> InvertedIndex:
    """Return the index with intersection lists precomputed for the logged queries. Search results are unchanged.

    MaxScore marks query terms as non-essential from the most frequent onward, so each term is paired with
    the query's next rarer term in the segment. This gives fewer pairs than there are terms in the log.
    """

    def build_intersections(rows: pa.Table) -> pa.Table:
        searcher = _SegmentSearcher(rows)
        term_pairs = sorted(
            {pair for terms in searcher.queries.values() for pair in pairwise(terms)}
        )
        intersections = [
            intersection(searcher.lists[term], searcher.lists[partner])
            for term, partner in term_pairs
        ]
        return pa.table(
            {
                "segment": pa.repeat(rows["segment"][0], len(term_pairs)),
                "term": pa.array([term for term, _ in term_pairs], pa.binary()),
                "partner": pa.array(
                    [partner for _, partner in term_pairs], pa.binary()
                ),
                "most": pa.array([pair.most for pair in intersections], pa.int64()),
                "documents": pa.array(
                    [pair.documents.tobytes() for pair in intersections], pa.binary()
                ),
            }
        )

    terms_df, weights_df = _extract_query_terms(
        index, query_log, id_column, text_column
    )
    grouped_postings = index.lists.join(
        _build_term_lookups(terms_df, weights_df), "term"
    ).groupBy("segment", "block")
    pairs_df = grouped_postings.applyInArrow(
        build_intersections,
        "segment bigint, term binary, partner binary, most bigint, documents binary",
    )
    return replace(index, pairs=materialize(pairs_df.distinct(), "pairs"))


def search(
    index: InvertedIndex,
    queries: DataFrame,
    id_column: str = "item_id",
    text_column: str = "text",
    top: int = 50,
) -> DataFrame:
    """Return each query's `top` documents with a positive score, as `query_id`, 1-based `rank`, `doc_id` and `score`.

    Query terms are deduplicated. Ties are broken by ascending document id, nulls last. Rows with the same
    id form one query, as do all rows with a null id. A query returns no rows if it is null, is empty or
    matches nothing, or if the index is empty.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    terms_df, weights_df = _extract_query_terms(index, queries, id_column, text_column)
    index_df = (
        index.lists
        if index.pairs is None
        else index.lists.unionByName(index.pairs, allowMissingColumns=True)
    )
    id_type = index.lists.schema["ids"].dataType.elementType.simpleString()
    schema = (
        f"query_id {dict(terms_df.dtypes)['query_id']}, doc_id {id_type}, score bigint"
    )

    def rank_segment(rows: pa.Table) -> pa.Table:
        return _SegmentSearcher(rows).best(top)

    def search_segments(postings_df: DataFrame, query_terms_df: DataFrame) -> DataFrame:
        return (
            postings_df.join(_build_term_lookups(query_terms_df, weights_df), "term")
            .groupBy("segment", "block")
            .applyInArrow(rank_segment, schema)
        )

    def take_top_hits(hits_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            hits_df,
            "query_id",
            "doc_id",
            [F.desc("score"), F.asc_nulls_last("doc_id")],
            top,
        )

    is_sampled = F.expr(f"pmod(xxhash64(segment), {SEGMENT_SAMPLING_DIVISOR}) = 0")
    sample_hits_df = materialize(
        take_top_hits(search_segments(index_df.filter(is_sampled), terms_df)), "scouted"
    )
    thresholds_df = sample_hits_df.filter(F.col("rank") == top).selectExpr(
        "query_id AS scouted_id", "score"
    )
    term_thresholds_df = terms_df.join(
        thresholds_df, F.expr("query_id <=> scouted_id"), "left"
    )
    remaining_hits_df = search_segments(
        index_df.filter(~is_sampled),
        term_thresholds_df.withColumn("floor", F.coalesce("score", "floor")),
    )
    return take_top_hits(
        remaining_hits_df.unionByName(sample_hits_df.drop("rank"))
    ).select("query_id", "rank", "doc_id", "score")


class _SegmentSearcher:
    """Searches one segment for one query block. `queries` maps (query id, score threshold) to terms, most frequent first."""

    def __init__(self, rows: pa.Table) -> None:
        self.lists: dict[bytes, PostingList] = {}
        self.pairs: dict[tuple[bytes, bytes], IntersectionList] = {}
        self.queries: dict[tuple[object, int], list[bytes]] = defaultdict(list)
        self._ids = rows["ids"].combine_chunks().flatten()
        self._query_type = rows["queries"].type.value_type["query_id"].type
        for row in sorted(
            rows.drop_columns("ids").to_pylist(),
            key=lambda row: (row["weight"], row["term"]),
        ):
            term = row["term"]
            doc_numbers = np.frombuffer(row["documents"], np.uint16)
            if row.get("partner"):
                self.pairs[term, row["partner"]] = IntersectionList(
                    doc_numbers, row["most"]
                )
            elif term != DIRECTORY_KEY:
                impacts = np.frombuffer(row["impacts"], np.uint32)
                weight = row["weight"]
                self.lists[term] = PostingList(
                    doc_numbers, impacts, np.int64(weight), weight * row["most"]
                )
                for query in row["queries"]:
                    self.queries[query["query_id"], query["floor"]].append(term)

    def best(self, top: int) -> pa.Table:
        query_ids, doc_numbers, scores = [], [], []
        for (query_id, threshold), terms in self.queries.items():
            pairs = [None, *map(self.pairs.get, pairwise(terms))]
            hits = find_top_documents(
                [self.lists[term] for term in terms],
                pairs,
                len(self._ids),
                top,
                threshold,
            )
            query_ids += [query_id] * len(hits.scores)
            doc_numbers += hits.documents.tolist()
            scores += hits.scores.tolist()
        return pa.table(
            {
                "query_id": pa.array(query_ids, self._query_type),
                "doc_id": self._ids.take(pa.array(doc_numbers, pa.int32())),
                "score": pa.array(scores, pa.int64()),
            }
        )


def _build_posting_lists(
    rows: pa.Table, segment: int, scoring: Bm25, count: int, total_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's directory row and posting lists. Documents are numbered in id order, which breaks ties."""
    rows = rows.sort_by("id")
    token_chunks = []
    lengths = []
    for chunk in slice_batches(rows.to_batches(), "text"):
        words = TokenizedTexts(chunk["text"])
        token_chunks.append(words.lowered())
        lengths.append(words.counts)
    lengths = np.concatenate(lengths)
    if not lengths.any():
        return
    encoded_tokens = pa.chunked_array(token_chunks).dictionary_encode()
    postings = (
        np.concatenate(
            [chunk.indices for chunk in encoded_tokens.chunks], dtype=np.int64
        )
        * DOCUMENTS_PER_SEGMENT
    )
    postings += np.repeat(np.arange(len(rows), dtype=np.uint16), lengths)
    postings.sort()
    run_bounds = find_run_bounds(postings)
    postings = postings[run_bounds[:-1]]
    term_frequencies = np.diff(run_bounds)
    doc_numbers = postings.astype(np.uint16)
    term_bounds = find_run_bounds(postings // DOCUMENTS_PER_SEGMENT)
    impacts = (
        10**9
        * term_frequencies
        // (
            1000 * term_frequencies
            + scoring.dampings(lengths, count, total_terms)[doc_numbers]
        )
    )

    ids = pa.ListArray.from_arrays([0, len(rows)], rows["id"].combine_chunks())
    columns = {
        "segment": np.full(len(term_bounds) - 1, segment),
        "term": encoded_tokens.chunks[-1].dictionary.cast(pa.binary()),
        "size": np.diff(term_bounds),
        "most": np.maximum.reduceat(impacts, term_bounds[:-1]),
        "documents": encode_fixed_width(doc_numbers, term_bounds),
        "impacts": encode_fixed_width(impacts.astype(np.uint32), term_bounds),
        "ids": pa.nulls(len(term_bounds) - 1, ids.type),
    }
    yield pa.RecordBatch.from_pydict(
        dict(zip(columns, ([segment], [DIRECTORY_KEY], [0], [0], [b""], [b""], ids)))
    )
    yield pa.RecordBatch.from_pydict(columns)


def _extract_query_terms(
    index: InvertedIndex, queries: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct (`query_id`, `term`) rows with their `block` and `floor`, and each term's IDF `weight` if positive."""
    texts_df = queries.selectExpr(
        f"{quoted(id_column)} AS query_id", f"{quoted(text_column)} AS text"
    )
    tokenized_df = map_column(
        texts_df, "text", word_lists, "terms array<binary>", ["query_id"]
    )
    exploded_df = tokenized_df.select(
        "query_id",
        F.explode(F.array_append("terms", F.lit(DIRECTORY_KEY))).alias("term"),
    )
    terms_df, num_terms = materialize_with_count(exploded_df.distinct(), "terms")
    num_blocks = max(1, math.ceil(num_terms / QUERY_TERMS_PER_BLOCK))
    idf_weight = F.expr(
        f"floor(1000 * ln({2 * index.documents + 2}D / (2 * sum(size) + 1))) AS weight"
    )
    weights_df = (
        index.lists.join(terms_df.select("term").distinct(), "term", "semi")
        .groupBy("term")
        .agg(idf_weight)
    )
    bucketed_df = terms_df.selectExpr(
        "*", f"pmod(xxhash64(query_id), {num_blocks}) AS block", "1L AS floor"
    )
    return bucketed_df, materialize(weights_df.filter("weight > 0"), "weights")


def _build_term_lookups(terms_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return one row per block and term, with the term's weight and the block's `queries` that contain it.

    The result is materialized so that Spark knows its size and can use a broadcast join if it is small.
    """
    queries_agg = F.collect_list(F.struct("query_id", "floor")).alias("queries")
    return materialize(
        terms_df.groupBy("block", "term").agg(queries_agg).join(weights_df, "term"),
        "requests",
    )
