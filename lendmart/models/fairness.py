"""Measure the disparate impact of score-based loan approval across age groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.ranks import running_totals

AGE_BANDS = ((18, 29), (30, 44), (45, 59), (60, 120))
UNKNOWN_AGE_BAND = "unknown"


def compute_approval_rates_by_age(
    scored_df: DataFrame, approved_percent: int = 80
) -> DataFrame:
    """Compute approval and false decline rates per `age_band` from rows with `score`, `label` and `age`.

    The cutoff is the lowest score with at least `approved_percent` of all rows at or below it, and
    tied scores get the same decision. `impact_ratio` divides a band's approval rate by the highest rate
    among the known bands; a ratio below 0.8 conventionally indicates adverse impact. The input is scanned twice.
    """
    score_counts_df = scored_df.groupBy(F.lit("all").alias("book"), "score").agg(
        F.count("*").alias("loans")
    )
    cumulative_df = running_totals(score_counts_df, ["book"], "score", ["loans"])
    cutoff_candidates_df = cumulative_df.filter(
        f"100 * loans_through >= {int(approved_percent)} * loans_total"
    )
    cutoff = cutoff_candidates_df.agg(F.min("score")).first()[0]

    band_clauses = " ".join(
        f"WHEN age BETWEEN {low} AND {high} THEN '{low}-{high}'"
        for low, high in AGE_BANDS
    )
    # A single-partition window is safe here because there is at most one row per band.
    max_approval_rate = F.max(
        F.expr(f"IF(age_band <> '{UNKNOWN_AGE_BAND}', approval_rate, NULL)")
    ).over(Window.partitionBy(F.lit(0)))
    return (
        scored_df.withColumn("is_approved", F.col("score") <= F.lit(cutoff))
        .groupBy(
            F.expr(f"CASE {band_clauses} ELSE '{UNKNOWN_AGE_BAND}' END AS age_band")
        )
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("count_if(label = 1) AS defaults"),
            F.expr("count_if(is_approved) AS approved"),
            F.expr("avg(score) AS mean_score"),
            F.expr("count_if(is_approved) / count(*) AS approval_rate"),
            F.expr(
                "try_divide(count_if(label = 0 AND NOT is_approved), count_if(label = 0)) AS good_decline_rate"
            ),
        )
        .withColumn("impact_ratio", F.try_divide("approval_rate", max_approval_rate))
    )
