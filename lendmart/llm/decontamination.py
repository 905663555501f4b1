"""Detect and remove benchmark contamination in training text using an Aho-Corasick automaton.

Texts are tokenized into words: runs of digits, lowercased ASCII letters and non-ASCII characters.
Each sliding window (word n-gram) of a question or answer becomes one pattern in the automaton
(Aho and Corasick, "Efficient string matching", 1975). The automaton scans each document once,
regardless of the pattern count, and matches are mapped back to character offsets in the original text.

The automaton is broadcast, so documents are not shuffled. Windows are counted up front: a benchmark
that exceeds the per-automaton limit is sharded across several automata, each requiring its own scan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted
from lendmart.llm.batches import map_column
from lendmart.llm.words import TokenizedTexts, word_lists
from lendmart.runtime import materialize, materialize_with_count

WINDOW_WORDS = 10

# An automaton with this many ten-word windows uses about 400 MB per Python worker.
WINDOWS_PER_AUTOMATON = 400_000

SPAN_FIELDS = ("first_word", "end_word", "start", "end")
SPANS_TYPE = f"array<struct<{', '.join(f'{name}: int' for name in SPAN_FIELDS)}>>"
CONTAMINATION_COLUMNS = ("n_words", "n_hit", "items", "spans")

# Merges adjacent or overlapping intervals in `spans`, which must be sorted.
MERGE_SPANS_SQL = f"""aggregate(spans, CAST(array() AS {SPANS_TYPE}), (done, span) -> IF(
    try_element_at(done, -1).end_word >= span.first_word,
    transform(done, (old, place) -> IF(place < size(done) - 1, old, struct(
        old.first_word, greatest(old.end_word, span.end_word) AS end_word,
        old.start, greatest(old.end, span.end) AS end))),
    concat(done, array(span))))"""


def build_benchmark_windows(
    benchmark: DataFrame,
    id_column: str = "item_id",
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return one row per benchmark `item` and distinct sliding window of `words`.

    Each text column (e.g. question, answer) is processed separately. A text shorter than
    `window_words` yields a single window; a null text or one with no words yields none. Rows with
    the same id are treated as one item, as are all rows with a null id.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = benchmark.selectExpr(
        f"{quoted(id_column)} AS item",
        f"explode(array({', '.join(map(quoted, text_columns))})) AS text",
    )
    starts_sql = f"sequence(1, greatest(1, size(words) - {window_words - 1}))"
    windows_sql = f"explode(transform({starts_sql}, first -> slice(words, first, {window_words}))) AS words"
    tokenized = map_column(texts, "text", word_lists, "words array<binary>", ["item"])
    return (
        tokenized.filter("size(words) > 0").selectExpr("item", windows_sql).distinct()
    )


def detect_contamination(
    documents: DataFrame,
    windows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    windows_per_automaton: int = WINDOWS_PER_AUTOMATON,
) -> DataFrame:
    """Match each full text against the windows from `build_benchmark_windows`.

    Returns the `keep` columns (default: all) plus:

    - `n_words`: the word count, and `n_hit`: the number of words covered by a matching window.
    - `items`: the sorted ids of the benchmark items with a matching window.
    - `spans`: the maximal runs of matched words, as word offsets [`first_word`, `end_word`) and
      character offsets [`start`, `end`) into the original text. All offsets are zero-based.

    Null and empty texts have no words. Rows are evaluated independently, so duplicate rows and
    null or duplicate ids are preserved. Empty `documents` yields no rows; empty `windows`, no hits.
    """
    windows, num_windows = materialize_with_count(windows, "windows")
    num_shards = max(1, math.ceil(num_windows / windows_per_automaton))
    first_shard, *other_shards = (
        windows.filter(f"pmod(xxhash64(item, words), {num_shards}) = {shard}")
        for shard in range(num_shards)
    )
    keep_columns = [
        name
        for name in (documents.columns if keep is None else keep)
        if name.lower() not in CONTAMINATION_COLUMNS
    ]
    keyed_df = documents.select(
        F.struct(*map(quoted, keep_columns)).alias("document"),
        F.col(quoted(text_column)).alias("text"),
        # Include the id in the join key so that duplicate texts don't skew a single task.
        F.concat_ws(
            " ", F.xxhash64(quoted(id_column)), F.sha2(quoted(text_column), 256)
        ).alias("key"),
    )
    if other_shards:
        scanned_df = _merge_additional_hits(
            _scan_for_matches(keyed_df, first_shard, ["document", "key"]),
            keyed_df,
            other_shards,
        )
    else:
        scanned_df = _scan_for_matches(keyed_df, first_shard, ["document"])
    hit_count_sql = "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word) AS n_hit"
    return scanned_df.selectExpr(
        "document.*", "n_words", hit_count_sql, "array_sort(items) AS items", "spans"
    )


def drop_contaminated(
    documents: DataFrame,
    windows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tolerated_share: float = 0.0,
) -> DataFrame:
    """Keep rows whose fraction of matched words is at most `tolerated_share`, preserving the input schema."""
    scanned_df = _scan_with_full_rows(documents, windows, id_column, text_column)
    return scanned_df.filter(
        F.col("n_hit") <= tolerated_share * F.col("n_words")
    ).select("whole.*")


def redact(
    documents: DataFrame,
    windows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    filler: str = "",
) -> DataFrame:
    """Replace each contaminated span with `filler`. All rows are returned; other text and nulls are unchanged."""
    clean_segments_sql = (
        "zip_with(concat(array(0), spans.end), concat(spans.start, array(length(text))),"
        " (start, end) -> substring(text, start + 1, end - start))"
    )
    redacted = F.expr(
        f"IF(size(spans) = 0, text, array_join({clean_segments_sql}, {literal(filler)}))"
    )
    scanned_df = _scan_with_full_rows(documents, windows, id_column, text_column)
    return scanned_df.select(
        F.col("whole").withField(quoted(text_column), redacted).alias("whole")
    ).select("whole.*")


class WindowMatcher:
    """Aho-Corasick matcher built from a table of windows with `words` and `item` columns.

    Each word is encoded as two symbols representing its id in the benchmark vocabulary. This needs
    a third of the states of character-level matching, and no match can start or end mid-word.
    """

    def __init__(self, windows: pa.Table) -> None:
        words = windows["words"].combine_chunks()
        dictionary_array = words.flatten().cast(pa.large_binary()).dictionary_encode()
        self._vocabulary = dictionary_array.dictionary
        self._item_type = windows["item"].type
        encoded = self._spelled(dictionary_array.indices)
        ends = 2 * np.cumsum(words.value_lengths().to_numpy())
        items_by_pattern = defaultdict(list)
        for start, end, item in zip([0, *ends], ends, windows["item"].to_pylist()):
            items_by_pattern[encoded[start:end]].append(item)
        self._items = list(items_by_pattern.values())
        self._lengths = np.array(
            [len(pattern) // 2 for pattern in items_by_pattern], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(items_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        """Return the word count, matched items and matched spans for each text."""
        words = TokenizedTexts(texts)
        encoded = self._spelled(pc.index_in(words.lowered(), self._vocabulary))
        matches = self._automaton.iter(encoded) if self._items else ()
        end_offsets, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        last_words = end_offsets // 2
        first_words = last_words - self._lengths[pattern_ids] + 1
        in_same_text = words.owners[first_words] == words.owners[last_words]
        first_words = first_words[in_same_text]
        last_words = last_words[in_same_text]
        pattern_ids = pattern_ids[in_same_text]

        items_by_text = [set() for _ in range(len(texts))]
        for text_index, pattern_id in set(
            zip(words.owners[last_words].tolist(), pattern_ids.tolist())
        ):
            items_by_text[text_index].update(self._items[pattern_id])
        item_lists = pa.array(map(list, items_by_text), pa.list_(self._item_type))
        return [
            pa.array(words.counts),
            item_lists,
            _merge_match_spans(words, first_words, last_words),
        ]

    def _spelled(self, word_ids: pa.Array) -> str:
        """Encode each word id as two symbols. Out-of-vocabulary words share one reserved id."""
        unknown_id = len(self._vocabulary)
        base = math.isqrt(unknown_id) + 1
        high, low = np.divmod(word_ids.fill_null(unknown_id).to_numpy(), base)
        return (
            np.column_stack([1 + high, 1 + base + low])
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )


def _merge_match_spans(
    words: TokenizedTexts, first_words: np.ndarray, last_words: np.ndarray
) -> pa.Array:
    """Merge adjacent or overlapping matches into maximal spans for each text."""
    order = np.argsort(first_words)
    first_words = first_words[order]
    max_last_words = np.maximum.accumulate(last_words[order])
    is_span_start = np.ones(len(first_words), bool)
    is_span_start[1:] = (first_words[1:] > max_last_words[:-1] + 1) | (
        words.owners[first_words[1:]] != words.owners[max_last_words[:-1]]
    )
    first_words = first_words[is_span_start]
    last_words = max_last_words[np.roll(is_span_start, -1)]
    text_indices = words.owners[first_words]
    fields = (
        first_words - words.first_words[text_indices],
        last_words + 1 - words.first_words[text_indices],
        *words.code_points_before(
            np.stack([words.starts[first_words], words.ends[last_words]]), text_indices
        ),
    )
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], SPAN_FIELDS
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(words.counts) + 1)), spans
    )


def _scan_for_matches(
    df: DataFrame, windows: DataFrame, keep: Sequence[str]
) -> DataFrame:
    broadcast_windows = df.sparkSession.sparkContext.broadcast(
        {"windows": windows.toArrow()}
    )

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        # Workers cache broadcast values across tasks, so the automaton is built once per worker.
        cache = broadcast_windows.value
        if "matcher" not in cache:
            cache["matcher"] = WindowMatcher(cache["windows"])
        return cache["matcher"].scan(texts)

    output_schema = f"n_words bigint, items array<{dict(windows.dtypes)['item']}>, spans {SPANS_TYPE}"
    return map_column(df, "text", scan_batch, output_schema, keep)


def _merge_additional_hits(
    scanned_df: DataFrame, keyed_df: DataFrame, window_shards: Sequence[DataFrame]
) -> DataFrame:
    """Merge in matches from the remaining window shards, materializing only the rows with hits."""
    hit_dfs = [
        materialize(
            _scan_for_matches(keyed_df, windows, ["key"]).filter("size(spans) > 0"),
            "hits",
        )
        for windows in window_shards
    ]
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(f"more_{name}")
        for name in ("items", "spans")
    )
    joined_df = scanned_df.join(
        reduce(DataFrame.union, hit_dfs).groupBy("key").agg(*agg_exprs), "key", "left"
    )
    merged_columns = {
        name: F.expr(f"array_sort(array_union({name}, coalesce(more_{name}, array())))")
        for name in ("items", "spans")
    }
    return joined_df.withColumns(merged_columns).withColumn(
        "spans", F.expr(MERGE_SPANS_SQL)
    )


def _scan_with_full_rows(
    documents: DataFrame, windows: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    packed_df = documents.selectExpr(
        "struct(*) AS whole",
        f"{quoted(id_column)} AS id",
        f"{quoted(text_column)} AS text",
    )
    scanned_df = detect_contamination(packed_df, windows, "id", keep=["whole"])
    return scanned_df.withColumn("text", F.col("whole")[text_column])
