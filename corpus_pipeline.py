"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes the session, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns, regardless of their names. Texts are never truncated,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm import bpe, jobs, mixing, quality
from lendmart.llm.exact_dedup import drop_exact_duplicates
from lendmart.llm.near_dedup import drop_near_duplicates
from lendmart.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `documents` and `labels` in `sf_dir`.

    Rows are scored on text only, with null treated as empty, so duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality(docs, jobs.sampled_quality_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null text counts as empty; null ids rank lowest."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form one cluster. Rows with the same id are kept or dropped together,
    and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighted by the square root of their size, downsampling the large ones.

    Very small sources are included in full and don't limit the output, which retains about half of
    the rows or more. Rows are returned in mix order, which matches the stored files' name order.
    Null is treated as a regular source, duplicate rows are counted individually, and text is ignored.
    """
    return mixing.mix(docs, mixing.compute_temperature_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, their `decoded` text, and `n_tokens`.

    Existing columns with these names are overwritten. Null text yields no tokens, and duplicate rows are kept.
    """
    vocabulary = bpe.WordBpe.load()
    encoded = bpe.encode(
        docs, vocabulary, keep=[name for name in docs.columns if name != "text"]
    )
    return bpe.decode(encoded, vocabulary).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
