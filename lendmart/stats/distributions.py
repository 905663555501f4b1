"""Exact univariate and pairwise feature statistics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import finite_or_null, literal, quoted
from lendmart.operators.moments import compute_pairwise_moments
from lendmart.operators.quantiles import exact_quantiles
from lendmart.operators.ranks import separation
from lendmart.operators.reshape import feature_values
from lendmart.runtime import create_local_dataframe
from lendmart.schemas import NUMERIC_FEATURES, SNAPSHOT_DATE


def profile_features(
    features_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the missing count, min, max, mean, standard deviation and exact median per feature and month.

    Uses the lower median, so it is always an observed value. The median takes two passes over the data;
    the other metrics come from a single wide aggregation, so only one row per month is unpivoted.
    """
    values_df = feature_values(features_df, features, [SNAPSHOT_DATE])
    group_keys = ["feature", SNAPSHOT_DATE]
    medians_df = exact_quantiles(values_df, group_keys, parts=2, cuts=[1]).selectExpr(
        *group_keys, "value AS median_value"
    )
    summary_exprs = (
        f"""struct({literal(name)} AS feature, count(*) AS row_count, count(*) - count({column}) AS missing,
                   min({column}) AS min_value, max({column}) AS max_value,
                   avg({column}) AS mean_value, stddev_samp({column}) AS stddev_value)"""
        for name, column in zip(features, map(quoted, features))
    )
    finite_df = features_df.selectExpr(
        SNAPSHOT_DATE,
        *(f"{finite_or_null(quoted(name))} AS {quoted(name)}" for name in features),
    )
    monthly_stats_df = finite_df.groupBy(SNAPSHOT_DATE).agg(
        F.expr(f"array({', '.join(summary_exprs)}) AS summaries")
    )
    return monthly_stats_df.selectExpr(SNAPSHOT_DATE, "inline(summaries)").join(
        medians_df, group_keys, "left"
    )


def compute_feature_auc_ks(
    labelled_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute each feature's exact univariate AUC and KS statistic for separating defaults from good loans.

    An AUC below 0.5 means that defaults tend to have lower values.
    """
    metrics_df = separation(
        feature_values(labelled_df, features, ["label"]), ["feature"], "value", "label"
    )
    feature_names_df = create_local_dataframe(
        labelled_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return feature_names_df.join(metrics_df, "feature", "left").fillna(
        0, ["goods", "bads"]
    )


def compute_feature_correlations(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of every feature pair over the rows where both are present.

    The correlation is null if either feature is constant on those rows.
    """
    sorted_features = sorted(features)
    correlation_sql = "try_divide(products, sqrt(squares_a) * sqrt(squares_b))"
    correlations_df = compute_pairwise_moments(df, sorted_features).selectExpr(
        "column_a AS feature_a",
        "column_b AS feature_b",
        "pair_rows",
        f"IF(varies, greatest(least({correlation_sql}, 1D), -1D), NULL) AS correlation",
    )
    pairs_df = create_local_dataframe(
        df.sparkSession,
        list(combinations(sorted_features, 2)),
        "feature_a string, feature_b string",
    )
    return pairs_df.join(correlations_df, pairs_df.columns, "left").fillna(
        0, ["pair_rows"]
    )
