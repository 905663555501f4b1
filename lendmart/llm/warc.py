"""Write deduplicated WARC archives, read them back, and resolve their revisit records.

Duplicate payloads are detected by shuffling headers only, and the results are sent back to the
input splits. Each payload is stored once as a response record, and its duplicates as revisit records
that reference it. All I/O uses Spark's built-in reader and writer, so archives can be stored on any
file system Spark supports and a failed task leaves no partial output.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendmart.functions.sqltext import quoted
from lendmart.llm import warc_format
from lendmart.llm.batches import MAX_BATCH_BYTES, map_batches, slice_batches
from lendmart.llm.in_place import with_derived_columns
from lendmart.llm.salting import (
    explode_salts,
    with_salt,
    salt_bitmask,
    with_group_aggregates,
)
from lendmart.runtime import parallel_map
from lendmart.sources.files import move, list_paths

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, page_id bigint, url string, date string, "
    "refers_to_record string, payload_digest string, payload_bytes bigint, payload binary"
)

# Records are packed into runs of about this size, one per row, so maxRecordsPerFile acts as a file size limit.
RUN_BYTES = 1 << 20


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_bytes: int = 0,
    content_type: str = "text/html; charset=utf-8",
    date: datetime | None = None,
    file_bytes: int = 128 << 20,
    compression_level: int = 4,
) -> None:
    """Write one record per row, with generated headers, to `.warc.gz` files in a directory that must not exist yet.

    Among duplicate payloads of at least `min_bytes`, the row with the largest integer id becomes a
    response and the rest become revisits. Smaller payloads are always responses. The payload may be
    text (stored as UTF-8) or binary; null is treated as empty. A null URL becomes `about:blank`. A null
    id ranks lowest and is omitted from the header. Rows tied for the largest id are all responses, and
    identical rows produce identical records. Empty input produces no records. `date` defaults to now.
    Each task rolls over to a new file after about `file_bytes`; records over 1 MB make files larger.
    """
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    normalized_df = pages_df.selectExpr(
        f"bigint({quoted(id_column)}) AS page_id",
        f"{quoted(url_column)} AS url",
        f"coalesce(binary({quoted(payload_column)}), X'') AS payload",
    )
    # WARC digests use SHA-1, but it has known collisions, so deduplicate on SHA-256.
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    record_id = _generate_record_id(timestamp, content_hash).alias("record_id")

    def find_originals(headers_df: DataFrame) -> DataFrame:
        agg_exprs = (
            "max(struct(page_id, record_id, url)) AS original",
            "count(*) AS pages",
        )
        eligible_df = headers_df.where(F.col("size") >= min_bytes)
        duplicates_df = with_group_aggregates(
            eligible_df, "content", "place", *agg_exprs, having="pages > 1"
        )
        return duplicates_df.where("NOT page_id <=> original.page_id").select(
            "place", "original"
        )

    header_columns = [
        "page_id",
        "url",
        content_hash,
        record_id,
        F.length("payload").alias("size"),
    ]
    records_df = with_derived_columns(
        normalized_df, header_columns, find_originals
    ).select("*", record_id)
    run_bytes = min(file_bytes, RUN_BYTES)
    # The text writer appends a separator to every row, which restores the zero byte stripped from each run.
    runs_df = _compress_record_runs(
        records_df, timestamp, content_type, compression_level, run_bytes
    ).selectExpr("string(run)")
    runs_df.write.options(
        lineSep="\0", compression="none", maxRecordsPerFile=file_bytes // run_bytes
    ).text(output_dir)
    _rename_archive_files(pages_df.sparkSession, output_dir)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files at the path into a DataFrame with `RECORD_SCHEMA`.

    Digest and size are computed from the payload; a revisit keeps its declared digest and has a null
    size and payload. A compressed file of any size is streamed through one task; an uncompressed file
    is loaded whole and must be under 2 GB. A corrupt file, or a payload that does not match its
    declared SHA-1, fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["piece"].to_pylist())
        )
        for file_path, file_rows in groupby(rows, itemgetter(0)):
            try:
                for fields, block in warc_format.parse_record_chunks(
                    chunk for _, chunk in file_rows
                ):
                    records.append(
                        _build_record_row(file_path, fields, block, payloads)
                    )
                    buffered_bytes += len(block) + len(file_path)
                    if buffered_bytes > MAX_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
            except ValueError as error:
                raise ValueError(f"{file_path}: {error}") from error
        yield pa.RecordBatch.from_pylist(records, schema)

    # Gzip files are not splittable, so each file's chunks arrive contiguously and in order.
    compressed_df = spark.read.text(
        path, lineSep=warc_format.RECORD_BOUNDARY.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc").load(path)
    )
    chunks_df = compressed_df.selectExpr(
        "_metadata.file_path AS path", "binary(value) AS piece"
    )
    return map_batches(
        chunks_df.union(uncompressed_df.select("_metadata.file_path", "content")),
        parse_batches,
        RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return responses and revisits, adding the original's payload, size and page id (`refers_to`) to each revisit.

    The original is the response that the revisit references or, if there is no reference, the response
    with the same digest and the largest page id. Unmatched revisits are kept, with those three
    columns null. Other record types are dropped. The input is scanned several times, and only
    payloads referenced by a revisit are shuffled.
    """
    responses_df = records_df.where("record_type = 'response'")
    revisits_df = records_df.where("record_type = 'revisit'").drop(
        "payload", "payload_bytes"
    )
    join_key_expr = "coalesce(refers_to_record, payload_digest, '')"
    revisits_df = with_salt(
        revisits_df.withColumn("wanted", F.expr(join_key_expr)), "record_id"
    )

    def find_references(headers_df: DataFrame) -> DataFrame:
        candidates_df = headers_df.selectExpr(
            "explode(array(record_id, payload_digest)) AS wanted", "page_id", "place"
        )
        best_match_df = candidates_df.groupBy("wanted").agg(
            F.expr("max(struct(page_id, place)).place AS place")
        )
        referenced_df = (
            revisits_df.groupBy("wanted")
            .agg(salt_bitmask())
            .join(best_match_df, "wanted")
        )
        # Each list has at most two entries: a response can only be referenced by its id or its digest.
        return referenced_df.groupBy("place").agg(
            F.expr("collect_list(struct(wanted, salts)) AS requests")
        )

    annotated_df = with_derived_columns(
        responses_df, ["record_id", "payload_digest", "page_id"], find_references
    )
    originals_df = annotated_df.selectExpr(
        "inline(requests)", "page_id AS refers_to", "payload_bytes", "payload"
    )
    resolved_df = revisits_df.join(
        explode_salts(originals_df), ["wanted", "salt"], "left"
    ).drop("wanted", "salt")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _generate_record_id(timestamp: str, content_hash: Column) -> Column:
    """Derive a deterministic version 8 (custom) UUID from the row, so task retries produce the same id."""
    hex_digest = F.sha2(
        F.to_json(F.struct(F.lit(timestamp), "page_id", "url", content_hash)), 256
    )
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _compress_record_runs(
    records_df: DataFrame,
    timestamp: str,
    content_type: str,
    compression_level: int,
    run_bytes: int,
) -> DataFrame:
    """Gzip each record separately and pack them into runs of about `run_bytes`, stripping each run's last byte."""

    def build_gzip_member(row: dict) -> bytes:
        original = row["original"]
        payload = row["payload"]
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": row["record_id"],
            "WARC-Date": timestamp,
            "WARC-Target-URI": warc_format.escape_header_uri(row["url"]),
            "WARC-Payload-Digest": f"sha1:{warc_format.base32_sha1(payload)}",
            warc_format.PAGE_ID_FIELD: row["page_id"],
        }
        if original:
            fields |= {
                "WARC-Profile": warc_format.REVISIT_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": warc_format.escape_header_uri(
                    original["url"]
                ),
                "WARC-Refers-To-Date": timestamp,
            }
        block = warc_format.build_http_header(content_type, len(payload)) + (
            b"" if original else payload
        )
        return warc_format.compress_gzip_member(
            warc_format.serialize_record(fields, block), compression_level
        )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = bytearray()
        for batch in slice_batches(batches, "payload"):
            for member in map(build_gzip_member, batch.to_pylist()):
                if run and len(run) + len(member) > run_bytes:
                    yield pa.RecordBatch.from_pydict({"run": [bytes(run[:-1])]})
                    run.clear()
                run += member
        if run:
            yield pa.RecordBatch.from_pydict({"run": [bytes(run[:-1])]})

    return map_batches(records_df, compress_batches, "run binary")


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the newly committed `.txt` files in the output directory to `.warc.gz`."""
    stems = [
        f"{output_dir}/{name.removesuffix('.txt')}"
        for name in list_paths(spark, output_dir)
        if name.endswith(".txt")
    ]
    parallel_map(
        spark, lambda stem: move(spark, f"{stem}.txt", f"{stem}.warc.gz"), stems
    )


def _build_record_row(
    archive_path: str, fields: dict[str, str], block: bytes, include_payload: bool
) -> dict:
    declared_digest = fields.get("warc-payload-digest", "")
    page_id = fields.get(warc_format.PAGE_ID_FIELD.lower())
    record = {
        "archive": archive_path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": declared_digest.rpartition(":")[2].upper() or None,
    }
    if record["record_type"] == "revisit":
        return record
    payload = warc_format.extract_payload(fields, block)
    digest = warc_format.base32_sha1(payload)
    is_comparable = declared_digest.startswith("sha1:") and len(declared_digest) == len(
        f"sha1:{digest}"
    )
    if is_comparable and record["payload_digest"] != digest:
        raise ValueError(
            f"the payload of record {record['record_id']} contradicts its digest"
        )
    computed_fields = {"payload_digest": digest, "payload_bytes": len(payload)}
    return record | computed_fields | {"payload": payload if include_payload else None}
