from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lendmart.llm import definitions, jobs
from lendmart.llm.url_filter import apply_url_rules, build_rule_table
from lendmart.runtime import create_local_dataframe
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


def make_pages_df(spark, urls):
    return create_local_dataframe(
        spark, list(enumerate(urls)), "page_id bigint, url string"
    )


def test_job_matches_reference_sql_without_python_udfs(spark):
    input_dir = data_dir("sf0.01")
    result_df = jobs.url_verdicts(spark, input_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", get_physical_plan(result_df)
    )
    assert_same_rows(result_df, run_sql(definitions.URL_VERDICTS_SQL, input_dir))


def test_selects_same_rule_as_brute_force_matching(spark):
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(
            rng.choices(["a", "a-", "ab", "b", "é", "a0"], k=rng.randint(1, 4))
        )

    def random_path() -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(150)
    ]
    urls = [
        (
            rng.choice([random_host(), random_host(), f"{random_host()}.hot.a"]),
            random_path() + random_path(),
        )
        for _ in range(2_000)
    ]

    def brute_force_match(url_host: str, url_path: str) -> tuple[str | None, str]:
        matches = [
            (len(host + path), len(host), verdict, host + path)
            for verdict, host, path in rules
            if f".{url_host}".endswith(f".{host}") and url_path.startswith(path)
        ]
        return (max(matches)[3], max(matches)[2]) if matches else (None, "block")

    pages_df = make_pages_df(spark, [f"http://{host}{path}" for host, path in urls])
    result_df = apply_url_rules(
        pages_df, build_rule_table(spark, rules), default="block"
    )
    assert collect_sorted_tuples(result_df, "page_id", "rule", "verdict") == [
        (n, *brute_force_match(*url)) for n, url in enumerate(urls)
    ]


def test_supports_many_nested_rules_per_host(spark):
    numeric_rules_df = spark.range(3_000).selectExpr(
        "IF(id % 2 = 0, 'block', 'allow') AS verdict", "'/' || id AS path"
    )
    nested_rules_df = spark.range(1, 300).selectExpr(
        "'block' AS verdict", "'/' || repeat('é', int(id)) AS path"
    )
    rules_df = numeric_rules_df.union(nested_rules_df).withColumn(
        "host", F.lit("big.example")
    )
    rules_df = rules_df.unionByName(
        build_rule_table(
            spark, [("block", "a.big.example", "/1"), ("allow", "big.example#", "")]
        )
    )
    expected = {
        "http://big.example/2999x": ("big.example/2999", "allow"),
        "http://big.example/300008": ("big.example/300", "block"),
        "http://a.big.example/123": ("a.big.example/1", "block"),
        "http://a.big.example/1235": ("big.example/1235", "allow"),
        f"http://big.example/{'é' * 200}/x": (f"big.example/{'é' * 200}", "block"),
        "http://big.example/x": (None, "allow"),
    }
    result_df = apply_url_rules(make_pages_df(spark, list(expected)), rules_df)
    plan = get_physical_plan(result_df)
    assert (
        "collect_" not in plan and plan.count("Arguments: hashpartitioning(cell") == 1
    )
    assert {row.url: (row.rule, row.verdict) for row in result_df.collect()} == expected


def test_handles_edge_case_rows(spark):
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.net/en/": ("", "", None),
        "HTTP://WWW.Example.NET/en/X?y=/z#w": (
            "www.example.net",
            "/en/X",
            "example.net/en/",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "http://É.org/fr/\nx://b.net/": ("É.org", "/fr/\nx://b.net/", "org/fr/"),
        "://.net/": (".net", "/", "net/"),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/"),
    }
    pages_df = make_pages_df(spark, list(expected)).withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, "Verdict")}
    )
    pages_df = pages_df.union(pages_df.withColumn("page_id", F.lit(None))).union(
        pages_df
    )
    rules_df = build_rule_table(
        spark, [*jobs.URL_RULES, ("block", None, "/"), ("block", "", "")]
    )
    results = apply_url_rules(pages_df, rules_df).collect()
    assert len(results) == 3 * len(expected) and {row.key for row in results} == {
        "mine"
    }
    assert {row.url: (row.host, row.path, row.rule) for row in results} == expected
    assert all(
        row.verdict == ("block" if row.rule == "net/" else "allow") for row in results
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert collect_sorted_tuples(
        apply_url_rules(pages_df, build_rule_table(spark, []))
        .select("rule", "verdict")
        .distinct()
    ) == [(None, "allow")]
    with pytest.raises(Exception, match="verdict must be"):
        apply_url_rules(pages_df, build_rule_table(spark, [("maybe", "net", "/")]))
