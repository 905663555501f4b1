from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from lendmart.llm import fingerprints
from lendmart.llm.fingerprints import (
    NUM_LANES,
    MODULUS,
    remove_paragraphs,
    compute_fingerprint,
    from_hex,
    add_paragraphs,
    estimate_similarity,
    to_hex,
)
from tests.llm.corpus import documents, make_edge_case_documents, generate_prose
from tests.support import get_physical_plan, collect_sorted_tuples

SPARK_HASH_SEED = 42


def reference_fingerprint(text: str | None) -> list[int]:
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in re.split("[\r\n]", text or "")
        if line
    ]
    seeds = [
        xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), SPARK_HASH_SEED)
        for lane in range(NUM_LANES)
    ]
    return [
        sum((xxhash.xxh64_intdigest(digest, seed) & 510) - 255 for digest in digests)
        % MODULUS
        for seed in seeds
    ]


def of(text: str | None):
    return compute_fingerprint(F.lit(text).cast("string"))


def test_fingerprint_is_sum_of_paragraph_vectors(spark, either_ansi_mode):
    texts = [
        None,
        "",
        "\n",
        "a",
        "a\nb",
        "b\r\n\na",
        "a\na",
        "é 😀",
        generate_prose(random.Random(1), 40),
    ]
    fingerprinted_df = fingerprints.with_fingerprints(
        documents(spark, list(enumerate(texts))).repartition(2)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprinted_df))
    vectors = [
        row[1]
        for row in collect_sorted_tuples(fingerprinted_df, "doc_id", "fingerprint")
    ]
    assert vectors == [reference_fingerprint(text) for text in texts]
    assert (
        vectors[0] == vectors[2] == [0] * NUM_LANES
        and vectors[4] == vectors[5]
        and vectors[3] != vectors[6]
    )


def test_paragraphs_can_be_added_and_removed_incrementally(spark):
    invariants = (
        add_paragraphs(of("a\nb"), F.lit("c\na")) == of("a\na\nb\nc"),
        remove_paragraphs(of("a\nb\nc"), F.lit("b")) == of("c\na"),
        add_paragraphs(remove_paragraphs(of(None), F.lit("x")), F.lit("x")) == of(""),
        from_hex(to_hex(of("a\nb"))) == of("a\nb"),
    )
    assert all(spark.range(1).select(*invariants).first())


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def make_lines(start: int) -> str:
        return "\n".join(f"line {number}" for number in range(start, start + 100))

    similarity_cols = [
        estimate_similarity(of(make_lines(0)), of(make_lines(start)))
        for start in (0, 10, 50, 100)
    ]
    similarities = (
        spark.range(1)
        .select(
            *similarity_cols,
            estimate_similarity(of(""), of(None)),
            estimate_similarity(of(""), of("a")),
        )
        .first()
    )
    assert (
        list(similarities) == pytest.approx([1, 0.9, 0.5, 0, 1, 0], abs=0.2)
        and similarities[0] == 1 > similarities[1]
    )


def test_group_fingerprint_matches_fingerprint_of_concatenated_text(spark):
    corpus = documents(
        spark, [(1, "a\nb"), (1, "c"), (1, None), (None, "a"), (None, "a")]
    )
    aggregated_df = fingerprints.aggregate_fingerprints(
        fingerprints.with_fingerprints(corpus), ["doc_id"]
    )
    assert collect_sorted_tuples(aggregated_df) == [
        (None, reference_fingerprint("a\na")),
        (1, reference_fingerprint("c\nb\na")),
    ]


def test_handles_edge_case_rows(spark):
    corpus = make_edge_case_documents(spark).withColumnRenamed("key", "fingerprint")
    fingerprinted_df = fingerprints.with_fingerprints(corpus)
    assert (
        fingerprinted_df.columns == corpus.columns
        and fingerprinted_df.count() == corpus.count()
    )
    assert fingerprinted_df.select("fingerprint").distinct().count() == 8
    assert fingerprints.with_fingerprints(corpus.limit(0)).isEmpty()
