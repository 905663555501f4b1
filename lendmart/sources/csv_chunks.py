"""Parallel reading of a CSV file whose quoted values span lines.

A task that starts in the middle of a file can't know whether it is inside quotes. However, a multiline
record can only run from one unbalanced line (a line with an odd number of quotes) to the next, and only
if the result is well-formed and has as many fields as the header. The read therefore has three steps:

1. Each task packs its byte range into chunks of whole lines. For each chunk it records how the head
   would continue an open record, and whether the tail opens one, for both possible starting states.
2. A sequential scan over these small summaries, in file order, resolves each chunk's actual state.
3. The fragments of records that cross chunk boundaries are extracted and concatenated.

The resulting records don't depend on where the file is split, and a malformed quote affects only its own line.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendmart.functions.csv_text import RECORD_FIELD_PATTERN
from lendmart.runtime import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_PATTERN = re.compile(
    f"{RECORD_FIELD_PATTERN}(?:,{RECORD_FIELD_PATTERN})*+".encode()
)

CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "range_start": pa.int64(),
        "is_first": pa.bool_(),
        "text": pa.binary(),
        "head_end": pa.int32(),
        "head_commas": pa.int32(),
        "tail_start": pa.int32(),
        "tail_commas": pa.int32(),
        "opens_from_outside": pa.bool_(),
        "opens_from_inside": pa.bool_(),
    }
)
FRAGMENT_SCHEMA = pa.schema(
    {"record": pa.int64(), "place": pa.int32(), "chunk": pa.int64()}
)


def read_record_aligned_chunks(
    spark: SparkSession, paths: Sequence[str], num_fields: int
) -> DataFrame:
    """Read the files as text chunks (`value`, `_path`) that never split a record of `num_fields` fields.

    The files are read once. They can be split at any line feed; text between line feeds must fit in memory.
    """
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS range_start",
        "binary(value) AS line",
    )
    packed_df = lines_df.mapInArrow(
        lambda batches: _pack_lines_into_chunks(batches, num_fields),
        from_arrow_schema(CHUNK_SCHEMA),
    )
    observation = Observation()
    indexed_df = packed_df.withColumn("chunk", F.monotonically_increasing_id())
    chunks_df = materialize(
        indexed_df.observe(observation, F.expr("count_if(NOT is_first) AS cuts")),
        "chunks",
    )
    if not observation.get["cuts"]:
        return chunks_df.selectExpr("string(text) AS value", "path AS _path")

    def resolve_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (summary for batch in batches for summary in batch.to_pylist())
        for _, file_summaries in groupby(summaries, lambda summary: summary["path"]):
            yield pa.RecordBatch.from_pylist(
                list(find_cross_chunk_fragments(file_summaries, num_fields)),
                FRAGMENT_SCHEMA,
            )

    sorted_summaries_df = (
        chunks_df.drop("text")
        .repartition("path")
        .sortWithinPartitions("path", "range_start", "chunk")
    )
    fragments_df = materialize(
        sorted_summaries_df.mapInArrow(
            resolve_fragments, from_arrow_schema(FRAGMENT_SCHEMA)
        ),
        "fragments",
    )

    boundaries_df = fragments_df.groupBy("chunk").agg(
        F.expr("max(place) > 0 AS is_entered"), F.expr("min(place) = 0 AS is_left")
    )
    body_sql = "substring(IF(is_left, substring(text, 1, tail_start), text), IF(is_entered, head_end, 0) + 1)"
    bodies_df = chunks_df.join(boundaries_df, "chunk", "left").selectExpr(
        f"string({body_sql}) AS value", "path AS _path"
    )
    fragment_sql = "string(IF(place = 0, substring(text, tail_start + 1), substring(text, 1, head_end))) AS piece"
    record_expr = F.expr(
        f"array_join(array_sort(collect_list(struct(place, {fragment_sql}))).piece, '') AS value"
    )
    cross_chunk_df = (
        chunks_df.join(fragments_df, "chunk").groupBy("record", "path").agg(record_expr)
    )
    return bodies_df.union(cross_chunk_df.select("value", "path"))


def summarise_chunk(text: bytes, num_fields: int) -> dict:
    """Summarise a chunk of whole lines so that records crossing its boundaries can be found.

    The head runs to the end of the first unbalanced line, and the tail from the start of the last. A
    chunk with no unbalanced line is all head. The comma count of a head or tail is null if it can't be
    part of a well-formed record.
    """
    data = np.frombuffer(text, np.uint8)
    line_ends = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    unbalanced_lines = np.flatnonzero(
        np.bincount(np.searchsorted(line_ends, np.flatnonzero(data == ord('"')))) % 2
    )
    if not len(unbalanced_lines):
        return {
            "head_end": len(text),
            "head_commas": _count_delimiters(b'"' + text + b'"'),
        }
    line_starts = np.append(0, line_ends + 1)[unbalanced_lines].tolist()
    line_ends = line_ends[unbalanced_lines].tolist()

    # Consecutive unbalanced lines that delimit a valid record are paired greedily from the start of their run.
    first = last = len(unbalanced_lines) - 1
    while (
        first
        and _count_delimiters(text[line_starts[first - 1] : line_ends[first]])
        == num_fields - 1
    ):
        first -= 1
    is_last_unpaired = (last - first) % 2 == 0
    return {
        "head_end": line_ends[0],
        "head_commas": _count_delimiters(b'"' + text[: line_ends[0]]),
        "tail_start": line_starts[last],
        "tail_commas": _count_delimiters(text[line_starts[last] :] + b'"'),
        "opens_from_outside": is_last_unpaired,
        "opens_from_inside": is_last_unpaired if first else not is_last_unpaired,
    }


def find_cross_chunk_fragments(
    summaries: Iterable[dict], num_fields: int
) -> Iterator[dict]:
    """Yield the `record` ID, position (`place`) and `chunk` ID of each fragment of a cross-chunk record.

    `summaries` must be the chunk summaries of a single file, in order.
    """
    chunk_ids, comma_count = [], 0
    for summary in summaries:
        completes_record = False
        if chunk_ids and summary["head_commas"] is not None:
            chunk_ids.append(summary["chunk"])
            comma_count += summary["head_commas"]
            if summary.get("tail_start") is None:
                continue
            completes_record = comma_count == num_fields - 1
        if completes_record:
            yield from (
                {"record": chunk_ids[0], "place": position, "chunk": chunk_id}
                for position, chunk_id in enumerate(chunk_ids)
            )
        comma_count = summary.get("tail_commas")
        opens_record = (
            comma_count is not None
            and summary[
                "opens_from_inside" if completes_record else "opens_from_outside"
            ]
        )
        chunk_ids = [summary["chunk"]] if opens_record else []


def _pack_lines_into_chunks(
    batches: Iterator[pa.RecordBatch], num_fields: int
) -> Iterator[pa.RecordBatch]:
    """Yield one chunk per batch of lines, or one per file split if the batch spans several."""
    path = None
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ("path", "range_start")
        )
        for start, stop in pairwise(sorted({0}.union(*run_ends))):
            text = b"\n".join([*batch["line"][start:stop].to_pylist(), b""])
            (first_row,) = batch.slice(start, 1).to_pylist()
            is_first = first_row["path"] != path and not first_row["range_start"]
            path = first_row["path"]
            chunk = {
                **first_row,
                "is_first": is_first,
                "text": text,
                **summarise_chunk(text, num_fields),
            }
            yield pa.RecordBatch.from_pylist([chunk], CHUNK_SCHEMA)


def _count_delimiters(record: bytes) -> int | None:
    """Count the commas between a record's fields, or return None if it is malformed."""
    return (
        sum(part.count(b",") for part in record.split(b'"')[::2])
        if RECORD_PATTERN.fullmatch(record)
        else None
    )
