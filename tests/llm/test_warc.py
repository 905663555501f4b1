from __future__ import annotations

import gzip
import random
import zlib
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendmart.llm import definitions, jobs, warc, warc_format
from lendmart.llm.in_place import with_derived_columns
from lendmart.runtime import create_local_dataframe
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import (
    assert_same_rows,
    data_dir,
    run_sql,
    settings,
    collect_sorted_tuples,
)

# Synthetic payload that mimics a WARC record terminator followed by a new record header.
WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


def read_resolved_archives(spark, archive_dir):
    return warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))


def get_shuffle_file_sizes(spark) -> dict[str, int]:
    """Return the size in bytes of each shuffle data file, keyed by file name."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    paths = (
        path
        for local_dir in block_manager.localDirsString()
        for path in Path(local_dir).glob("*/shuffle_*.data")
    )
    return {path.name: spark._jvm.java.io.File(str(path)).length() for path in paths}


def test_job_matches_reference_sql(spark, tmp_path):
    pages_df = jobs.table(spark, data_dir("sf0.001"), "pages")
    duplicates_df = pages_df.where("page_id < 9").withColumn(
        "page_id", F.col("page_id") * 1_000 - 3_500
    )
    blank_pages_df = make_pages_df(spark, [(-1, None, None), (-2, "", "")])
    pages_df.union(duplicates_df).union(blank_pages_df).toPandas().to_parquet(
        tmp_path / "pages.parquet"
    )
    assert_same_rows(
        jobs.archived_pages(spark, str(tmp_path)),
        run_sql(definitions.ARCHIVED_PAGES_SQL, str(tmp_path)),
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [
        (1, "http://a/ b\r\n", WARC_LIKE_PAYLOAD),
        (2, "http://b/", WARC_LIKE_PAYLOAD),
        (2, "http://b/", WARC_LIKE_PAYLOAD),
        (None, "u", WARC_LIKE_PAYLOAD),
    ]
    rows += [(3, None, None), (4, "", ""), (5, "u", "long " * 4_000_000)]
    pages_df = make_pages_df(spark, rows).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )
    warc.write_archives(pages_df, str(tmp_path / "a b"))
    result_df = read_resolved_archives(spark, tmp_path / "a b").withColumn(
        "payload", F.col("payload").cast("string")
    )
    assert collect_sorted_tuples(
        result_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, "u", "revisit", 2, WARC_LIKE_PAYLOAD),
        (1, "http://a/%20b%0D%0A", "revisit", 2, WARC_LIKE_PAYLOAD),
        *[(2, "http://b/", "response", None, WARC_LIKE_PAYLOAD)] * 2,
        (3, "about:blank", "revisit", 4, ""),
        (4, "about:blank", "response", None, ""),
        (5, "u", "response", None, rows[-1][2]),
    ]
    warc.write_archives(pages_df.limit(0), str(tmp_path / "empty"))
    assert read_resolved_archives(spark, tmp_path / "empty").isEmpty()


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(spark, tmp_path):
    rows = [
        (n, f"http://a/{n}", "tiny" if n < 2 else "the same payload")
        for n in range(300)
    ]
    warc_date = datetime(2024, 5, 6, tzinfo=timezone.utc)
    warc.write_archives(
        make_pages_df(spark, rows),
        str(tmp_path / "out"),
        min_bytes=5,
        date=warc_date,
        file_bytes=4_000,
    )
    records = []
    for path in (tmp_path / "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        assert len(remaining) <= 4_000
        while remaining:
            decompressor = zlib.decompressobj(warc_format.GZIP_WBITS)
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(records) == 300 and all(
        record.startswith(b"WARC/1.1\r\n") for record in records
    )
    assert all(
        b"WARC-Date: 2024-05-06T00:00:00Z\r\n" in record
        and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert [
        sum(text in record for record in records)
        for text in (b"tiny", b"the same", b"revisit\r\n")
    ] == [2, 1, 297]


def test_write_does_not_shuffle_payloads(spark, tmp_path):
    payloads = [random.Random(n).randbytes(50_000) for n in range(100)]
    rows = [(n, f"http://a/{n}", payloads[n % 100]) for n in range(200)]
    create_local_dataframe(
        spark, rows, "page_id bigint, url string, html binary"
    ).write.parquet(str(tmp_path / "pages"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        existing_files = get_shuffle_file_sizes(spark)
        warc.write_archives(
            spark.read.parquet(str(tmp_path / "pages")), str(tmp_path / "out")
        )
        assert (
            0
            < sum(
                size
                for name, size in get_shuffle_file_sizes(spark).items()
                if name not in existing_files
            )
            < 200_000
        )
        actual = collect_sorted_tuples(
            read_resolved_archives(spark, tmp_path / "out"),
            "page_id",
            "refers_to",
            "payload",
        )
    assert actual == [
        (n, n + 100 if n < 100 else None, payloads[n % 100]) for n in range(200)
    ]


def test_derived_columns_handle_shuffled_input_and_reject_nondeterministic_input(spark):
    def double_even_ids(headers_df):
        return headers_df.where("id % 2 = 0").selectExpr("place", "2 * id AS twice")

    result_df = with_derived_columns(
        spark.range(50).repartition(7), ["id"], double_even_ids
    )
    assert collect_sorted_tuples(result_df) == [
        (n, None if n % 2 else 2 * n) for n in range(50)
    ]
    nondeterministic_df = spark.range(5).selectExpr(
        "id", "reflect('java.lang.System', 'nanoTime') AS moment"
    )
    with pytest.raises(Exception, match="changed between two scans"):
        with_derived_columns(nondeterministic_df, ["id"], double_even_ids).collect()


def test_read_fails_on_truncated_file(spark, tmp_path):
    # Deliberately corrupted for the test.
    gzip_member = gzip.compress(warc_format.serialize_record({}, bytes(range(200))))
    (tmp_path / "a.warc.gz").write_bytes(gzip_member + gzip_member[:-30])
    with pytest.raises(Exception, match="FAILED_READ_FILE|cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_resolves_externally_written_revisits_by_digest(spark, tmp_path):
    def make_record(
        record_type: str, record_id: int, payload: bytes, stored_payload: bytes
    ) -> bytes:
        headers = {"WARC-Type": record_type, "WARC-Record-ID": f"<urn:{record_id}>"}
        headers["WARC-Payload-Digest"] = f"sha1:{warc_format.base32_sha1(payload)}"
        return warc_format.serialize_record(
            headers, b"HTTP/1.1 200 OK\n\n" + stored_payload
        )

    (tmp_path / "a.warc").write_bytes(
        make_record("response", 1, b"x", b"x") + make_record("request", 2, b"", b"")
    )
    revisits = make_record("revisit", 3, b"x", b"") + make_record(
        "revisit", 4, b"y", b""
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(revisits))
    actual = collect_sorted_tuples(
        read_resolved_archives(spark, tmp_path), "record_id", "payload", "payload_bytes"
    )
    assert actual == [
        ("<urn:1>", b"x", 1),
        ("<urn:3>", b"x", 1),
        ("<urn:4>", None, None),
    ]

    # Deliberately corrupted for the test.
    (tmp_path / "c.warc").write_bytes(make_record("response", 5, b"x", b"z"))
    with pytest.raises(Exception, match="contradicts its digest"):
        read_resolved_archives(spark, tmp_path).collect()


@pytest.mark.parametrize("compress", [bytes, gzip.compress])
def test_parse_records_raises_on_truncated_archive(compress):
    archive_bytes = compress(warc_format.serialize_record({}, bytes(range(200))))
    assert len(list(warc_format.parse_records(archive_bytes))) == 1
    with pytest.raises(ValueError):
        list(warc_format.parse_records(archive_bytes[:-30]))
