"""Streaming file sources for the feeds' landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lendmart.functions.sqltext import literal
from lendmart.schemas import DELIVERY_COLUMNS, SNAPSHOT_DATE, Feed
from lendmart.sources.csv_files import CsvFiles, split_records

FILES_PER_BATCH = 10_000
BYTE_ORDER_MARK = "\ufeff"

FILE_COLUMNS = ("_arrived_file", "_multiline")
BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def read_file_name_stream(
    spark: SparkSession, source: CsvFiles | str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the paths of a feed's incoming CSV files (with headers), without opening them.

    The jobs in `streaming.datamart` read these files the same way as batch runs: each file is parsed
    using its own header and split across tasks, and malformed lines are quarantined.
    """
    files = CsvFiles(source) if isinstance(source, str) else source
    file_listing_df = (
        create_stream_reader(spark, BINARY_FILE_SCHEMA, files_per_batch)
        .format("binaryFile")
        .load(files.path)
    )
    return file_listing_df.select("path", F.lit(files.multiline)).toDF(*FILE_COLUMNS)


def read_feed_stream(
    spark: SparkSession,
    feed: Feed,
    source: CsvFiles | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a feed's CSV files (with headers) as its declared columns, all strings, parsed as in batch runs.

    A malformed record, or a header that doesn't match the declared columns in order, fails the batch
    with the file's path. Fix the file in place and restart to resume without data loss. Multiline files
    are loaded fully into memory. For less reliable input, use `read_file_name_stream` or a `StagingArea`.
    """
    files = CsvFiles(source) if isinstance(source, str) else source
    column_names = tuple(feed.declared)
    text_df = create_stream_reader(spark, {"value": "string"}, files_per_batch).text(
        files.path, wholetext=files.multiline
    )
    strip_bom_sql = f"IF({files.multiline} AND startswith(value, '{BYTE_ORDER_MARK}'), substring(value, 2), value)"
    text_df = text_df.selectExpr(
        f"{strip_bom_sql} AS value",
        "_metadata.file_path AS _path",
        f"{len(column_names)} AS _width",
    )
    # Only a header has a field equal to the date column's name. The cheaper substring check runs first.
    lowercase_fields_sql = "transform(_fields, field -> lower(field))"
    is_header_sql = f"contains(lower(_line), '{SNAPSHOT_DATE}') AND array_contains({lowercase_fields_sql}, '{SNAPSHOT_DATE}')"
    is_data_row_sql = f"""CASE WHEN _is_malformed THEN raise_error(concat('malformed record in ', _path))
                      WHEN NOT ({is_header_sql}) THEN true
                      WHEN {lowercase_fields_sql} = array({', '.join(map(literal, column_names))}) THEN false
                      ELSE raise_error(concat('unexpected header in ', _path)) END"""
    records_df = split_records(text_df, files.multiline).filter(F.expr(is_data_row_sql))
    return records_df.selectExpr(
        *(
            f"nullif(_fields[{index}], '') AS {name}"
            for index, name in enumerate(column_names)
        )
    )


def read_delivery_stream(
    spark: SparkSession, feed: Feed, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a feed's late rows from Parquet: its columns as strings, plus `received_at` and `delivery_id`."""
    column_types = {**dict.fromkeys(feed.declared, "string"), **DELIVERY_COLUMNS}
    return create_stream_reader(spark, column_types, files_per_batch).parquet(path)


def create_stream_reader(
    spark: SparkSession,
    column_types: dict[str, str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamReader:
    """Create a file stream reader with the given schema that processes each file once, regardless of age."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    # By default, Spark ignores files more than a week older than the newest file.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
