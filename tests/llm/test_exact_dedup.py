from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lendmart.llm import definitions, jobs
from lendmart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from lendmart.llm.salting import NUM_SALTS, explode_salts, with_salt, salt_bitmask
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    assert_same_rows(
        jobs.exact_duplicate_groups(spark, input_dir),
        run_sql(definitions.EXACT_DUPLICATE_GROUPS_SQL, input_dir),
    )


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["strong", "colliding"])
def test_groups_only_identical_texts_regardless_of_digest(spark, digest):
    rng = random.Random(1)
    texts = [
        rng.choice(["hot"] * 4 + ["Hot", "ho ", "cold", "", None, f"{n:03}"])
        for n in range(600)
    ]
    corpus = documents(spark, list(enumerate(texts))).repartition(5)
    groups = [
        [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        for text in texts
    ]
    duplicates_df = find_exact_duplicates(corpus, digest=digest).drop("digest")
    assert collect_sorted_tuples(duplicates_df) == [
        (n, group[-1], len(group), n == group[-1]) for n, group in enumerate(groups)
    ]
    assert collect_sorted_tuples(drop_exact_duplicates(corpus, digest=digest)) == [
        (n, texts[n]) for n, group in enumerate(groups) if n == group[-1]
    ]


def test_handles_edge_case_rows(spark):
    corpus = make_edge_case_documents(spark)
    rows = collect_sorted_tuples(
        find_exact_duplicates(corpus), "doc_id", "keep_id", "group_size", "kept"
    )
    assert rows[:4] == [
        (None, 1, 3, False),
        (None, 6, 4, False),
        (0, 1, 3, False),
        (1, 1, 3, True),
    ]
    assert rows.count((5, 6, 4, False)) == 2 and len(rows) == corpus.count()
    deduplicated_df = drop_exact_duplicates(corpus)
    assert (
        deduplicated_df.dtypes == corpus.dtypes
        and deduplicated_df.exceptAll(corpus).isEmpty()
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (n,) for n in (1, 2, 3, 4, 4, 6, 7, 8)
    ]
    assert (
        find_exact_duplicates(corpus.limit(0)).isEmpty()
        and drop_exact_duplicates(corpus.limit(0)).isEmpty()
    )


def test_duplicates_are_aggregated_map_side_then_per_salt_then_globally(spark):
    plan = get_physical_plan(
        drop_exact_duplicates(
            spark.range(9).selectExpr("id AS doc_id", "string(id % 2) AS text")
        )
    )
    shuffle_keys = [
        re.sub(r"#\d+", "", columns)
        for columns in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]
    assert (
        shuffle_keys == ["digest, salt, text", "digest, text"]
        and "partial_max_by" in plan
    )


def test_group_is_replicated_to_exactly_its_salts(spark):
    skewed_key_expr = "IF(id < 2500, -1, id DIV 2 + id % 2 * (id % 3) * 9999) AS k"
    salted_df = with_salt(spark.range(3_000).selectExpr("id", skewed_key_expr), "id")
    exploded_df = explode_salts(salted_df.groupBy("k").agg(salt_bitmask()))
    assert collect_sorted_tuples(exploded_df) == collect_sorted_tuples(
        salted_df.select("k", "salt").distinct()
    )
    assert exploded_df.filter("k = -1").count() == NUM_SALTS
