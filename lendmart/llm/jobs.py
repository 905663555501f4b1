"""Jobs that run the operators with production settings on the Parquet tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm import (
    bpe,
    collocations,
    decontamination,
    language,
    mixing,
    quality,
    search,
    toxicity,
    url_filter,
    warc,
)
from lendmart.llm.exact_dedup import find_exact_duplicates
from lendmart.llm.near_dedup import find_near_duplicates
from lendmart.runtime import materialize, make_scratch_path

# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Holdout splits as (fold, num_folds): rows where crc32(doc_id) % num_folds == fold are excluded from training.
QUALITY_HOLDOUT = LANGUAGE_HOLDOUT = (2, 4)
TOXICITY_HOLDOUT = (0, 5)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def quality_model(
    spark: SparkSession, sf_dir: str, statistics: DataFrame
) -> quality.QualityModel:
    """Fit the quality classifier on the labels outside the holdout set."""
    return quality.fit(
        statistics, table(spark, sf_dir, "labels").filter(~held_out(*QUALITY_HOLDOUT))
    )


def sampled_quality_model(
    spark: SparkSession, sf_dir: str, max_labels: int = 40_000
) -> quality.QualityModel:
    """Fit the quality classifier on a random sample of at most `max_labels` training labels.

    The sample is broadcast in a semi join, so statistics are computed only for the sampled documents.
    """
    train_labels = table(spark, sf_dir, "labels").filter(
        ~held_out(*QUALITY_HOLDOUT) & F.col("quality").isin(0, 1)
    )
    sample = materialize(
        train_labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(
            max_labels
        ),
        "labels",
    )
    labelled = table(spark, sf_dir, "documents").join(
        F.broadcast(sample), "doc_id", "semi"
    )
    return quality.fit(quality.compute_document_statistics(labelled), sample)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the quality threshold."""
    statistics = materialize(
        quality.compute_document_statistics(table(spark, sf_dir, "documents")),
        "statistics",
    )
    scored = quality.score_statistics(
        statistics, quality_model(spark, sf_dir, statistics)
    )
    return scored.select(
        "doc_id",
        held_out(*QUALITY_HOLDOUT),
        "score",
        _predict_label(quality.QUALITY_THRESHOLD),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (word similarity >= 0.8), found via five-word shingles."""
    return find_near_duplicates(table(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    vocabulary = bpe.WordBpe.load()
    encoded = bpe.encode(table(spark, sf_dir, "documents"), vocabulary, keep=["doc_id"])
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule from `URL_RULES`."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.build_rule_table(spark, URL_RULES)
    ).drop("url")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the `lang` labels outside the holdout set."""
    documents = table(spark, sf_dir, "documents")
    model = language.fit(documents.filter(~held_out(*LANGUAGE_HOLDOUT)))
    predictions = language.identify(documents, model, keep=["doc_id"])
    return predictions.select(
        "doc_id", held_out(*LANGUAGE_HOLDOUT), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    archive_dir = make_scratch_path(spark, "archives")
    warc.write_archives(table(spark, sf_dir, "pages"), archive_dir)
    headers = materialize(
        warc.read_archives(spark, archive_dir, payloads=False), "records"
    )
    return warc.resolve_revisits(headers).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it meets the toxicity threshold."""
    documents = table(spark, sf_dir, "documents")
    model = toxicity.fit(
        documents, table(spark, sf_dir, "labels").filter(~held_out(*TOXICITY_HOLDOUT))
    )
    scored = toxicity.score(documents, model, keep=["doc_id"])
    return scored.select(
        "doc_id",
        held_out(*TOXICITY_HOLDOUT),
        "score",
        _predict_label(toxicity.TOXICITY_THRESHOLD),
    )


def mixing_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in a data mix that weights sources by the square root of their size."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "source")
    return mixing.build_schedule(
        documents, mixing.compute_temperature_weights(documents)
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(table(spark, sf_dir, "documents")).withColumnRenamed(
        "digest", "text_sha256"
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with `benchmark`: matched word count, items and spans."""
    windows = decontamination.build_benchmark_windows(table(spark, sf_dir, "benchmark"))
    return decontamination.detect_contamination(
        table(spark, sf_dir, "documents"), windows, keep=["doc_id"]
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(array_sort(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "array_join(transform(spans, span -> concat(span.start, '-', span.end)), ',') AS character_spans",
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among 2- to 5-grams that occur at least 100 times."""
    return collocations.rank_collocations(
        collocations.find_frequent_phrases(table(spark, sf_dir, "documents"))
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each `benchmark` item."""
    items = table(spark, sf_dir, "benchmark")
    index = search.with_intersection_lists(
        search.build_index(table(spark, sf_dir, "documents")), items
    )
    return search.search(index, items).withColumnRenamed("query_id", "item_id")


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
