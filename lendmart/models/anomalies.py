"""Detect anomalous financials and ages, which reach the silver layer because it has no range checks."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal
from lendmart.operators.joins import skew_aware_left_join
from lendmart.operators.quantiles import central_ranges
from lendmart.runtime import materialize
from lendmart.schemas import CUSTOMER_KEY, FINANCIALS, NUMERIC_FEATURES
from lendmart.stats.distributions import compute_feature_correlations

FINANCIAL_COLUMNS = tuple(
    name for name in FINANCIALS.value_columns if name in NUMERIC_FEATURES
)

# Amounts span orders of magnitude, so they are scored on an asinh scale: logarithmic above
# about 100 and linear below, where zeros and small debts are common.
AMOUNT_COLUMNS = (
    "annual_income",
    "monthly_inhand_salary",
    "outstanding_debt",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
)
AMOUNT_SCALE = 100

FEATURE_EXPRS = {
    "age": "age",
    **{
        name: f"asinh({name} / {AMOUNT_SCALE})" if name in AMOUNT_COLUMNS else name
        for name in FINANCIAL_COLUMNS
    },
}

# Distance between the 5th and 95th percentiles of a normal distribution, in standard deviations.
NORMAL_90_PERCENT_WIDTH = 3.29

# Scores at or above this threshold are anomalies. Such values are also excluded from the correlations.
ANOMALY_THRESHOLD = 6.0

# Weaker correlations have too little predictive value; stronger ones would flag rounding errors as anomalies.
MIN_CORRELATION, MAX_CORRELATION = 0.3, 0.995

# Sentinel z-score for infinite values, larger than any finite 32-bit value can produce.
INFINITE_SCORE = 1e100


def score_financial_anomalies(
    attributes_df: DataFrame, financials_df: DataFrame
) -> DataFrame:
    """Compute robust z-scores for every customer and month in the two silver tables.

    `single_score` is the distance of the most extreme feature, `single_feature`, from its median.
    `joint_score` is how far two individually plausible features, `joint_features`, deviate from their
    usual relationship, such as a salary inconsistent with the income. `score` is the higher of the two.
    Missing values are not anomalies. If a month has conflicting versions, the highest score is used.
    """
    ages_df, finances_df = (
        df.filter("customer_id IS NOT NULL")
        .selectExpr(*CUSTOMER_KEY, *columns)
        .distinct()
        for df, columns in (
            (attributes_df, ["age"]),
            (financials_df, FINANCIAL_COLUMNS),
        )
    )
    ages_df = materialize(ages_df, "ages")
    finances_df = materialize(finances_df, "finances")
    keys_df = (
        ages_df.select(*CUSTOMER_KEY)
        .union(finances_df.select(*CUSTOMER_KEY))
        .distinct()
    )
    features_df = skew_aware_left_join(
        keys_df, [ages_df, finances_df], CUSTOMER_KEY
    ).selectExpr(
        *CUSTOMER_KEY,
        *(
            f"float(nanvl({expression}, NULL)) AS {name}"
            for name, expression in FEATURE_EXPRS.items()
        ),
    )
    features_df = materialize(features_df, "measures")

    z_scores_df = features_df.selectExpr(
        *CUSTOMER_KEY,
        *(f"{z} AS {name}" for name, z in _robust_z_score_exprs(features_df).items()),
    )
    inlier_exprs = {
        name: f"IF(abs({name}) < {ANOMALY_THRESHOLD}, {name}, NULL)"
        for name in FEATURE_EXPRS
    }
    single_score_exprs = {name: f"abs({name})" for name in FEATURE_EXPRS}
    joint_score_exprs = {
        f"{a} and {b}": f"abs({inlier_exprs[a]} - ({literal(r)}) * {inlier_exprs[b]}) / {literal(math.sqrt(1 - r * r))}"
        for (a, b), r in _find_most_correlated_pairs(
            z_scores_df.selectExpr(
                *(f"{z} AS {name}" for name, z in inlier_exprs.items())
            )
        ).items()
    }
    return (
        z_scores_df.selectExpr(
            *CUSTOMER_KEY,
            f"{_max_score_sql(single_score_exprs)} AS single",
            f"{_max_score_sql(joint_score_exprs)} AS joint",
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(F.max("single").alias("single"), F.max("joint").alias("joint"))
        .withColumn("score", F.expr("greatest(single.score, joint.score)"))
        .selectExpr(
            *CUSTOMER_KEY,
            "score",
            f"score >= {ANOMALY_THRESHOLD} AS is_anomaly",
            "single.score AS single_score",
            "single.name AS single_feature",
            "joint.score AS joint_score",
            "joint.name AS joint_features",
        )
    )


def _robust_z_score_exprs(features_df: DataFrame) -> dict[str, str]:
    """Build SQL for each feature's z-score, centred on the median and scaled by an outlier-resistant spread."""
    ranges = central_ranges(features_df.drop(*CUSTOMER_KEY))
    z_score_exprs = {}
    for name in FEATURE_EXPRS:
        low, median, high = ranges.get(name, (0.0, 0.0, 0.0))
        z = f"({name} - ({literal(median)})) / {literal((high - low) / NORMAL_90_PERCENT_WIDTH or 1.0)}"
        z_score_exprs[name] = (
            f"IF(abs({z}) = {literal(math.inf)}, {literal(INFINITE_SCORE)}, {z})"
        )
    return z_score_exprs


def _find_most_correlated_pairs(z_scores_df: DataFrame) -> dict[tuple[str, str], float]:
    """Pair each feature with its most strongly correlated feature and return the correlation per pair."""
    correlations_df = compute_feature_correlations(
        z_scores_df, tuple(FEATURE_EXPRS)
    ).filter(f"abs(correlation) >= {MIN_CORRELATION}")
    best_pairs = {}
    for pair in sorted(
        correlations_df.collect(),
        key=lambda pair: (abs(pair.correlation), pair.feature_a, pair.feature_b),
    ):
        best_pairs[pair.feature_a] = best_pairs[pair.feature_b] = pair
    return {
        (pair.feature_a, pair.feature_b): math.copysign(
            min(abs(pair.correlation), MAX_CORRELATION), pair.correlation
        )
        for pair in best_pairs.values()
    }


def _max_score_sql(score_exprs: Mapping[str, str]) -> str:
    """Build SQL for the highest score and its name, defaulting to 0 and null if all scores are null."""
    structs = (
        f"named_struct('score', {score}, 'name', {literal(name)})"
        for name, score in score_exprs.items()
    )
    default_struct = "named_struct('score', 0D, 'name', string(NULL))"
    return f"array_max(array({', '.join([*structs, default_struct])}))"
