"""Exact frequent-phrase counting and collocation ranking, without shuffling the text of rare phrases.

Nearly all n-grams in a corpus are rare, so they are shuffled only as fingerprints of about two bytes:

1. Pack the texts into blocks of bounded size.
2. Fingerprint and pre-aggregate the n-grams in each block, then range-partition the counts into
   shards, keeping the block id as a reference to the occurrences.
3. Sum the counts in each shard and send the frequent fingerprints back to their source blocks.
4. Match those fingerprints against each block's text to recover the phrases, then sum by shard.

A hash collision can only inflate a fingerprint's count. The last step groups by phrase text, so
collisions add a little work but never affect the result. No phrase data is broadcast or collected,
and even the most frequent phrase shuffles at most one entry per block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted
from lendmart.llm.batches import to_bytes_list, rebatch_by_size, map_batches
from lendmart.llm.packing import (
    encode_fixed_width,
    decode_varints,
    find_run_bounds,
    encode_varints,
)
from lendmart.llm.rabin_karp import WORD_SEPARATORS, SEGMENT_DELIMITERS, NGrams
from lendmart.llm.salting import top_n_per_group, explode_salts, with_salt, salt_bitmask
from lendmart.llm.words import TokenizedTexts
from lendmart.runtime import materialize

MIN_COUNT = 100
MAX_WORDS = 5
UNDETERMINED_LANGUAGE = "und"

BLOCK_BYTES = 3 << 20
MAX_BUFFERED_PHRASES = 400_000
MAX_CELLS_PER_SHARD = 1 << 22
SHARDS_PER_PARTITION = 8

# Number of hash cells (buckets) per n-gram. Lower values cause more collisions to verify.
CELLS_PER_NGRAM = 4.0

SEGMENT_DELIMITER_PATTERN = re.compile(b"[%s]" % re.escape(SEGMENT_DELIMITERS))


@dataclass(frozen=True)
class HashSpace:
    """Maps 64-bit fingerprints to hash cells, with `width` cells in each of the `shards`."""

    shards: int
    width: int

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints // np.uint64((1 << 64) // (self.shards * self.width) + 1)
        ).view(np.int64)


def find_frequent_phrases(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Find phrases of up to `max_words` words that occur at least `min_count` times in a language.

    Returns `lang`, `phrase`, `size` and `count`. ASCII letters are lowercased. Text is split into
    segments at . , ; : ! ? and line breaks, and segments into words at spaces and tabs. Phrases never
    cross segment boundaries, and overlapping occurrences are all counted. The empty phrase (size 0)
    holds the total word count for its language.

    A null language defaults to `und`. Null or empty text has no words, duplicate rows are all counted,
    and empty input returns no rows. Long texts are split at segment boundaries, so no occurrence is lost.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    lang_expr = f"coalesce(string({quoted(language_column)}), '{UNDETERMINED_LANGUAGE}') AS lang"
    blocks_df = materialize(
        _pack_blocks(documents.selectExpr(lang_expr, f"{quoted(text_column)} AS text")),
        "blocks",
    )
    num_cells = max(
        1,
        math.ceil(
            CELLS_PER_NGRAM
            * max_words
            * (blocks_df.agg(F.sum("words")).first()[0] or 0)
        ),
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(
        SHARDS_PER_PARTITION * num_partitions,
        math.ceil(num_cells / MAX_CELLS_PER_SHARD),
    )
    cells = HashSpace(num_shards, math.ceil(num_cells / num_shards))

    frequent_cells_df = _find_frequent_cells(
        _count_fingerprints(blocks_df, cells, max_words), cells, min_count
    )
    # The collected list is bounded: a block has no more candidate cells than n-grams.
    candidates_df = frequent_cells_df.groupBy("block").agg(
        F.collect_list(F.struct("shard", "cells")).alias("wanted")
    )
    counts_df = _count_candidate_phrases(
        blocks_df.join(candidates_df.hint("merge"), "block", "left"), cells, max_words
    )
    size_expr = "IF(phrase = '', 0, size(split(phrase, ' '))) AS size"
    totals_df = _aggregate_phrase_counts(counts_df, min_count).withColumn(
        "phrase", F.col("phrase").cast("string")
    )
    return totals_df.selectExpr("lang", "phrase", size_expr, "count")


def rank_collocations(
    phrases_df: DataFrame, top: int = 2_000, subsumed_percent: int = 100
) -> DataFrame:
    """Rank the `top` collocations per language from the output of `find_frequent_phrases`.

    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`. A phrase that occurs a times in n
    words, split into two parts that occur l and r times, scores exactly floor(1000 * a * n / (l * r)).
    The lowest-scoring split is used, with ties going to the earliest. A phrase is excluded if a longer
    frequent phrase contains it and has at least `subsumed_percent` percent of its count. Ranking ties
    are broken by a descending, then by the phrase in byte order.
    """
    phrases_df = materialize(phrases_df, "phrases")
    split_expr = "explode(sequence(1, size - 1)) AS cut"
    sides = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - size), '')"
    splits_df = phrases_df.filter("size > 1").selectExpr(
        "lang", "phrase", "size", "count AS a", split_expr
    )
    sides_df = with_salt(
        splits_df.selectExpr(
            "lang", "phrase", "a", "cut", f"posexplode({sides}) AS (side, part)"
        ),
        "phrase",
    )
    # A part's most frequent superphrase is always a one-word extension, which has the part as one side of a split.
    part_stats_df = sides_df.groupBy("lang", "part").agg(
        salt_bitmask(), F.max("a").alias("around")
    )
    parts_df = materialize(
        part_stats_df.join(
            phrases_df.withColumnRenamed("phrase", "part"), ["lang", "part"]
        ),
        "parts",
    )

    count_exprs = (
        F.expr(f"max(IF(side = {side}, count, NULL)) AS {name}")
        for side, name in enumerate("lrn")
    )
    to_decimal = "CAST({} AS decimal(38, 0))".format
    min_scores_df = (
        sides_df.join(explode_salts(parts_df), ["lang", "part", "salt"])
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*count_exprs)
        .withColumn(
            "score",
            F.expr(f"({to_decimal('a')} * n * 1000) DIV ({to_decimal('l')} * r)"),
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.expr("min(struct(score, cut, l, r, n)) AS weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )
    subsumed_df = parts_df.filter(
        f"size > 1 AND 100 * {to_decimal('around')} >= {int(subsumed_percent)} * {to_decimal('count')}"
    )
    filtered_df = min_scores_df.join(
        subsumed_df.selectExpr("lang", "part AS phrase"), ["lang", "phrase"], "anti"
    )
    ranked_df = top_n_per_group(
        filtered_df, "lang", "phrase", [F.desc("score"), F.desc("a"), "phrase"], top
    )
    return ranked_df.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _pack_blocks(texts: DataFrame) -> DataFrame:
    """Pack rows into blocks, each with its compressed `texts`, word count (`words`) and id (`block`)."""
    block_bytes = BLOCK_BYTES

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_size(batches, "text", block_bytes):
            for block in (
                [table] if len(table) > 1 else _split_at_delimiters(table, block_bytes)
            ):
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
                with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                    writer.write_table(block)
                num_words = len(
                    TokenizedTexts(block["text"], SEGMENT_DELIMITERS + WORD_SEPARATORS)
                )
                yield pa.RecordBatch.from_pydict(
                    {"texts": [sink.getvalue().to_pybytes()], "words": [num_words]}
                )

    return map_batches(texts, pack_partition, "texts binary, words bigint").withColumn(
        "block", F.monotonically_increasing_id()
    )


def _split_at_delimiters(row: pa.Table, size: int) -> Iterator[pa.Table]:
    (text,), start = to_bytes_list(row["text"]), 0
    while start < len(text):
        match = SEGMENT_DELIMITER_PATTERN.search(text, start + size)
        stop = match.end() if match else len(text)
        yield pa.table({"lang": row["lang"], "text": [text[start:stop]]})
        start = stop


def _load_ngrams(texts: pa.BinaryScalar) -> NGrams:
    return NGrams(pa.ipc.open_stream(texts.as_py()).read_all())


def _count_fingerprints(
    blocks_df: DataFrame, cells: HashSpace, max_words: int
) -> DataFrame:
    """Count n-grams per hash cell, returning one row per `block` and `shard`.

    Each row holds the number of non-empty cells (`entries`), their delta-encoded ids (`gaps`) and their `counts`.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                ngrams = _load_ngrams(texts)
                cell_ids = np.concatenate(
                    [
                        cells.of(ngrams.fingerprints(size + 1))
                        for size in range(max_words)
                    ]
                )
                cell_ids.sort()
                runs = find_run_bounds(cell_ids)
                cell_ids = cell_ids[runs[:-1]]
                bounds = find_run_bounds(cell_ids // cells.width)
                deltas = np.diff(cell_ids, prepend=0).astype(np.uint32)
                shards, deltas[bounds[:-1]] = np.divmod(
                    cell_ids[bounds[:-1]], cells.width
                )
                payload = {
                    "gaps": encode_varints(deltas, bounds),
                    "counts": encode_varints(np.diff(runs).astype(np.uint32), bounds),
                }
                metadata = {
                    "shard": shards,
                    "block": np.full(len(shards), block_id),
                    "entries": np.diff(bounds),
                }
                yield pa.RecordBatch.from_pydict(metadata | payload)

    schema = "shard bigint, block bigint, entries bigint, gaps binary, counts binary"
    return map_batches(blocks_df.select("block", "texts"), count_partition, schema)


def _find_frequent_cells(
    fingerprints_df: DataFrame, cells: HashSpace, min_count: int
) -> DataFrame:
    """Return the `cells` of each `block` and `shard` that reach `min_count` across the corpus.

    Each shard is streamed. Block references are buffered only while their cell is below `min_count`,
    so hot keys do not accumulate in memory.
    """

    def filter_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(cells.width, np.int64)
        pending_cells = pending_blocks = np.empty(0, np.int64)
        for batch in batches:
            entries = batch["entries"].to_numpy()
            prefix_sums = np.cumsum(decode_varints(batch["gaps"]))
            cell_ids = prefix_sums - np.repeat(
                np.append(0, prefix_sums[np.cumsum(entries)[:-1] - 1]), entries
            )
            np.add.at(totals, cell_ids, decode_varints(batch["counts"]))
            pending_cells = np.concatenate([pending_cells, cell_ids])
            pending_blocks = np.concatenate(
                [pending_blocks, np.repeat(batch["block"].to_numpy(), entries)]
            )
            is_frequent = totals[pending_cells] >= min_count
            block_ids = pending_blocks[is_frequent]
            bounds = find_run_bounds(block_ids)
            yield pa.RecordBatch.from_pydict(
                {
                    "block": block_ids[bounds[:-1]],
                    "shard": pa.repeat(batch["shard"][0], len(bounds) - 1),
                    "cells": encode_fixed_width(
                        pending_cells[is_frequent].astype(np.uint32), bounds
                    ),
                }
            )
            pending_cells = pending_cells[~is_frequent]
            pending_blocks = pending_blocks[~is_frequent]

    return fingerprints_df.groupBy("shard").applyInArrow(
        filter_shard, "block bigint, shard bigint, cells binary"
    )


def _count_candidate_phrases(
    blocks_df: DataFrame, cells: HashSpace, max_words: int
) -> DataFrame:
    """Count the phrases that hash to each block's candidate cells (`wanted`).

    Returns newline-delimited `phrases` and their partial `counts` by `shard` and `lang`.
    """

    def extract_phrases(
        texts: pa.BinaryScalar, by_shard: list[dict]
    ) -> Iterator[pa.Table]:
        shard_cells = [
            np.int64(row["shard"] * cells.width)
            + np.frombuffer(row["cells"], np.uint32)
            for row in by_shard
        ]
        candidate_cells = np.sort(
            np.concatenate([*shard_cells, [cells.shards * cells.width]])
        )

        def is_candidate(fingerprints: np.ndarray) -> np.ndarray:
            cell_ids = cells.of(fingerprints)
            return (
                candidate_cells[np.searchsorted(candidate_cells, cell_ids)] == cell_ids
            )

        for matches in _load_ngrams(texts).phrases(max_words, is_candidate):
            shards = cells.of(matches["fingerprint"].to_numpy()) // cells.width
            yield matches.drop_columns("fingerprint").append_column(
                "shard", pa.array(shards)
            )

    def pack_counts(tables: Sequence[pa.Table]) -> pa.RecordBatch:
        grouped = _sum_counts_by_key(tables, "shard", "lang", "phrase").group_by(
            ["shard", "lang"], use_threads=False
        )
        lists = (
            grouped.aggregate([("phrase", "list"), ("count", "list")])
            .combine_chunks()
            .to_batches()[0]
        )
        counts = encode_varints(
            lists["count_list"].flatten().to_numpy(),
            lists["count_list"].offsets.to_numpy(),
        )
        columns = [
            lists["shard"],
            lists["lang"],
            pc.binary_join(lists["phrase_list"], b"\n"),
            counts,
        ]
        return pa.RecordBatch.from_arrays(
            columns, ["shard", "lang", "phrases", "counts"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for texts, candidates in zip(batch["texts"], batch["wanted"]):
                buffer += extract_phrases(texts, candidates.as_py() or [])
                if sum(map(len, buffer)) > MAX_BUFFERED_PHRASES:
                    yield pack_counts(buffer)
                    buffer = []
        if buffer:
            yield pack_counts(buffer)

    schema = "shard bigint, lang string, phrases binary, counts binary"
    return map_batches(blocks_df.select("texts", "wanted"), count_partition, schema)


def _aggregate_phrase_counts(counts_df: DataFrame, min_count: int) -> DataFrame:
    """Sum the partial counts by language and phrase text, keeping phrases that reach `min_count`.

    Each shard is streamed, holding one running total per distinct phrase in memory.
    """

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = []
        for batch in batches:
            phrases = pc.split_pattern(batch["phrases"], b"\n")
            columns = [
                batch["lang"].take(phrases.value_parent_indices()),
                phrases.flatten(),
                decode_varints(batch["counts"]),
            ]
            totals = [
                _sum_counts_by_key(
                    [*totals, pa.table(columns, ["lang", "phrase", "count"])],
                    "lang",
                    "phrase",
                )
            ]
        yield from totals[0].filter(
            pc.greater_equal(totals[0]["count"], min_count)
        ).to_batches()

    return counts_df.groupBy("shard").applyInArrow(
        aggregate_shard, "lang string, phrase binary, count bigint"
    )


def _sum_counts_by_key(tables: Sequence[pa.Table], *keys: str) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns([*keys, "count"])
