"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.runtime import create_local_dataframe

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "sun",
    "ab",
    "ore",
    "vin",
    "du",
    "pe",
    "ost",
    "ra",
    "ne",
    "zu",
    "il",
)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "node",
    "salt",
    "digest",
    "document",
    "page",
    "draw",
    "rest",
    "key",
    "size",
    "a.b `c`",
)


def generate_words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(
    rng: random.Random, num_sentences: int = 8, syllables: Sequence[str] = SYLLABLES
) -> str:
    lines = (
        " ".join(generate_words(rng, rng.randint(6, 14), syllables)).capitalize() + "."
        for _ in range(num_sentences)
    )
    return "\n".join(lines)


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a corpus of edge cases.

    Covers null, empty, blank and very long texts, null and duplicate IDs, duplicate rows and conflicting column names.
    """
    rng = random.Random(0)
    typical_text = generate_prose(rng)
    texts = [
        None,
        "",
        " \n\t",
        "7",
        "😀 ß İ",
        typical_text,
        typical_text,
        "x" * 200_000,
        generate_prose(rng, 20_000),
    ]
    rows = [
        *enumerate(texts),
        (5, typical_text),
        (None, typical_text),
        (None, None),
        (4, "another text under a taken id"),
    ]
    source_column = F.expr(
        "element_at(array('web', NULL, 'books'), int(pmod(coalesce(doc_id, 0), 3)) + 1)"
    )
    conflicting_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return documents(spark, rows).withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "source": source_column,
            **conflicting_columns,
        }
    )
