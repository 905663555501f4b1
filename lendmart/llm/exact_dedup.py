"""Skew-resistant exact deduplication, for corpora where one text may account for many of the rows.

Duplicates are aggregated in three stages: a map-side partial aggregation within each task, a
salted aggregation with one task per salt of a digest, and a final aggregation over at most
`NUM_SALTS` candidates. The text is part of the grouping key at every stage, so hash collisions
never cause distinct texts to be treated as duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted
from lendmart.llm.salting import explode_salts, with_salt, salt_bitmask
from lendmart.runtime import materialize

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Return each row's id, `keep_id`, `group_size`, `kept` flag and text `digest`.

    The row with the largest id is kept in each group of identical texts. Null text is treated as
    empty, and null ids rank lowest. Duplicate rows are each counted and returned, and are all
    marked `kept` if they have the largest id. Empty input yields no rows.
    """
    keyed_df = _build_dedup_keys(documents, id_column, text_column, digest)
    salted_groups = keyed_df.groupBy("digest", "salt", "text").agg(
        F.max("id").alias("id"), F.count("*").alias("size")
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "text")
        .agg(
            F.max("id").alias("keep_id"),
            F.sum("size").alias("group_size"),
            salt_bitmask(),
        )
    )
    # Materialize a group's text only when it is needed to resolve a digest collision.
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = materialize(
        groups.withColumn("told_apart_by", F.when(has_collision, F.col("text"))).drop(
            "text"
        ),
        "copies",
    )

    joined_df = keyed_df.join(explode_salts(groups), ["digest", "salt"])
    if not groups.filter("told_apart_by IS NOT NULL").isEmpty():
        joined_df = joined_df.filter("told_apart_by IS NULL OR told_apart_by = text")
    return joined_df.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.expr("id <=> keep_id AS kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Deduplicate to exactly one row per text, with all columns, using the `find_exact_duplicates` rules.

    Ties between rows with the same text and id are broken arbitrarily.
    """
    other_columns = [name for name in documents.columns if name != text_column]
    payload = F.struct(
        F.col(quoted(text_column)).isNull().alias("text_is_null"),
        *(
            F.col(quoted(name)).alias(f"column_{i}")
            for i, name in enumerate(other_columns)
        ),
    )
    keyed_df = _build_dedup_keys(
        documents, id_column, text_column, digest, payload.alias("rest")
    )
    agg_exprs = (
        F.max("id").alias("id"),
        F.max_by("rest", F.struct("id")).alias("rest"),
    )
    deduped_df = (
        keyed_df.groupBy("digest", "salt", "text")
        .agg(*agg_exprs)
        .groupBy("digest", "text")
        .agg(*agg_exprs)
    )

    columns = {name: F.col(f"rest.column_{i}") for i, name in enumerate(other_columns)}
    columns[text_column] = F.when(~F.col("rest.text_is_null"), F.col("text"))
    return deduped_df.select(*(columns[name].alias(name) for name in documents.columns))


def _build_dedup_keys(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    digest: DigestFunction,
    *extra_columns: Column,
) -> DataFrame:
    text = F.coalesce(quoted(text_column), F.lit(""))
    keys = (
        F.col(quoted(id_column)).alias("id"),
        text.alias("text"),
        digest(text).alias("digest"),
    )
    return with_salt(documents.select(*keys, *extra_columns), "id")
