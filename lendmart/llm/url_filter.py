"""Allow and block rules for URLs, matched by a sort-merge range join using only built-in functions.

With its labels reversed, a host and all its subdomains form one key interval: `example.net` covers
every key with the prefix `net.example.`. A host key followed by a path defines an interval in the same
way. Any two intervals are nested or disjoint. URLs and interval endpoints are sorted together and
processed in two sweep-line passes. First, the stack of open hosts gives each URL its matching hosts that
have rules. Then, for each of those hosts, the top of the stack of open paths is the longest matching rule.

After one shuffle, the sweeps run in many independent hash buckets (the `cell` column). A domain maps to
one bucket, or is salted across several if it has many URLs, with its rules replicated to each. Neither
table is broadcast or globally sorted, and the cost per URL is independent of its host's rule count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted
from lendmart.runtime import materialize

VERDICTS = ("allow", "block")
CELLS_PER_PARTITION = 16

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Intervals are half-open, so at equal keys both close and open events sort before URLs.
CLOSE, OPEN, URL = -1, 1, 2

# This byte never occurs in UTF-8, so appending it to a prefix sorts after every key with that prefix.
UPPER_BOUND_SENTINEL = "X'FF'"

# Separates the host key from the path. It cannot occur in a URL's host or path.
PATH_KEY_SEPARATOR = "#"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with ASCII letters lower-cased. Empty if absent."""
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 2)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `apply_url_rules` from a small number of (verdict, host, path) tuples."""
    structs_sql = ", ".join(
        f"struct({', '.join(map(literal, rule))})" for rule in rules
    )
    array_sql = f"CAST(array({structs_sql}) AS array<struct<verdict: string, host: string, path: string>>)"
    return spark.range(1, numPartitions=1).selectExpr(f"inline({array_sql})")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return every row with its URL's `host` and `path`, the best matching `rule`, and the `verdict`.

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest rule takes precedence; ties go to the longer host, then to block.
    If no rule matches, `rule` is null and the verdict is `default`. The same applies to a null URL or
    one without `://`, whose host and path are empty. Rules without a host are ignored, and a null rule
    path matches every path. Duplicate rows are preserved, and empty input returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    url = F.col(quoted(url_column))
    urls = pages.select(
        F.struct("*").alias("page"),
        F.xxhash64(quoted(id_column), url).alias("draw"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    rules = materialize(_with_host_key(_deduplicate_rules(rules)), "rules")
    # The host stack holds at most one host per distinct label count.
    max_depth = rules.agg(F.count_distinct("labels")).first()[0]
    best_matches = _sweep_paths(
        _sweep_hosts(
            _build_sweep_events(_with_host_key(urls), rules), max(max_depth, 1)
        )
    )

    passthrough_columns = [
        name
        for name in pages.columns
        if name.lower() not in ("host", "path", "rule", "verdict")
    ]
    return best_matches.select(
        *(F.col("page")[name].alias(name) for name in passthrough_columns),
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one `rule` per host and path, as a struct that sorts by precedence."""
    verdict = F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict")).otherwise(
        F.raise_error(F.lit(f"a rule's verdict must be one of {VERDICTS}"))
    )
    normalized_rules = rules.filter("host <> ''").select(
        verdict.alias("verdict"),
        _lower_ascii(F.col("host")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
    )
    rule_expr = "struct(length(host) + length(path) AS length, length(host) AS host_length, verdict, host, path)"
    return (
        normalized_rules.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .selectExpr("host", f"{rule_expr} AS rule")
    )


def _with_host_key(df: DataFrame) -> DataFrame:
    """Add the reversed host (`key`), its label count (`labels`) and its last two labels (`domain`)."""
    return df.selectExpr(
        "*",
        "concat(array_join(reverse(split(host, '[.]')), '.'), '.') AS key",
        "size(split(host, '[.]')) AS labels",
        "substring_index(host, '.', -2) AS domain",
    )


def _build_sweep_events(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Build an event for each URL and for both endpoints of each host and rule interval, in every bucket that needs it."""
    num_buckets = CELLS_PER_PARTITION * int(
        urls.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Domains get buckets in proportion to their URL count, so fewer than `num_buckets` domains are salted.
    domain_counts = materialize(urls.groupBy("domain").count(), "domains")
    total_urls = domain_counts.agg(F.sum("count")).first()[0] or 1
    skewed_domains = domain_counts.selectExpr(
        "domain", f"int(ceil(count / {total_urls} * {num_buckets})) AS spread"
    ).filter("spread > 1")
    hosts = rules.select("key", "labels", "domain").distinct()
    intervals = rules.drop("host").unionByName(hosts, allowMissingColumns=True)
    urls, intervals = (
        df.join(F.broadcast(skewed_domains), "domain", "left").fillna({"spread": 1})
        for df in (urls, intervals)
    )

    def bucket_expr(offset: str) -> str:
        return f"pmod(pmod(xxhash64(domain), {num_buckets}) + {offset}, {num_buckets}) AS cell"

    url_events = urls.selectExpr(
        bucket_expr("pmod(draw, spread)"),
        "binary(key) AS key",
        f"{URL} AS kind",
        "page",
        "host",
        "path",
    )
    # Rules for a top-level domain can match in any bucket, so replicate them to all buckets.
    replicated_intervals = intervals.selectExpr(
        "*",
        f"binary(IF(rule IS NULL, key, concat(key, '{PATH_KEY_SEPARATOR}', rule.path))) AS prefix",
        f"explode(sequence(0, IF(labels = 1, {num_buckets}, spread) - 1)) AS offset",
    )
    endpoints_expr = f"stack(2, prefix, {OPEN}, concat(prefix, {UPPER_BOUND_SENTINEL}), {CLOSE}) AS (key, kind)"
    return url_events.unionByName(
        replicated_intervals.selectExpr(bucket_expr("offset"), "rule", endpoints_expr),
        allowMissingColumns=True,
    )


def _cumulative_window(*partition_columns: str) -> WindowSpec:
    return (
        Window.partitionBy("cell", *partition_columns)
        .orderBy("key", "kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _sweep_hosts(events: DataFrame, max_depth: int) -> DataFrame:
    """Return the rule endpoints, plus one row per URL and host on its stack, keyed by that host and the URL's path.

    Level n of the stack is the host most recently opened at depth n. Only a URL's first row carries its `page`.
    """
    is_host = f"kind <> {URL} AND rule IS NULL"
    events = events.withColumn(
        "depth", F.sum(F.expr(f"IF({is_host}, kind, 0)")).over(_cumulative_window())
    )
    stack_levels = (
        F.last(
            F.expr(f"IF({is_host} AND kind = {OPEN} AND depth = {level}, key, NULL)"),
            True,
        ).over(_cumulative_window())
        for level in range(1, max_depth + 1)
    )
    open_hosts_expr = f"IF(kind = {URL}, slice(stack, 1, int(depth)), NULL)"
    return (
        events.withColumn("stack", F.array(*stack_levels))
        .filter(f"NOT ({is_host})")
        .selectExpr("*", f"posexplode_outer({open_hosts_expr}) AS (level, above)")
        .selectExpr(
            *("cell", "kind", "rule", "host", "path"),
            f"IF(kind = {URL}, concat(above, binary(concat('{PATH_KEY_SEPARATOR}', path))), key) AS key",
            "IF(level > 0, NULL, page) AS page",
        )
    )


def _sweep_paths(events: DataFrame) -> DataFrame:
    """Return each `page` with `best`, the highest-precedence rule among the top-of-stack rules of its matching hosts.

    The top of the stack is the rule most recently opened at the current depth.
    """
    stack_top = F.last(F.expr(f"IF(kind = {OPEN}, rule, NULL)"), True).over(
        _cumulative_window("depth")
    )
    return (
        events.withColumn(
            "depth",
            F.sum(F.expr(f"IF(kind = {URL}, 0, kind)")).over(_cumulative_window()),
        )
        .withColumn("top", stack_top)
        .filter(f"kind = {URL}")
        .withColumn(
            "best", F.max("top").over(Window.partitionBy("cell", "host", "path"))
        )
        .filter("page IS NOT NULL")
    )
