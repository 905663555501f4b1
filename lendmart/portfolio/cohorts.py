"""Cohort analysis: vintage curves by origination month and survival curves by loan term."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.delinquency import DEFAULT_DPD, is_late
from lendmart.schemas import SNAPSHOT_DATE


def vintage_curves(ledger: DataFrame) -> DataFrame:
    """Aggregate currently delinquent and ever-delinquent loans by origination month and month on book."""
    loan_window = Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)
    return (
        ledger.withColumn("late", is_late())
        .withColumn("ever_late", F.max("late").over(loan_window))
        .filter("loan_start_date IS NOT NULL")
        .groupBy(F.trunc("loan_start_date", "month").alias("cohort"), "mob")
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("count_if(late) AS late_loans"),
            F.expr("count_if(ever_late) AS ever_late_loans"),
            F.expr("count_if(late) / count(*) AS late_rate"),
            F.expr("count_if(ever_late) / count(*) AS ever_late_rate"),
            F.expr("sum(balance) AS balance"),
            F.expr("sum(IF(late, balance, 0)) AS late_balance"),
        )
    )


def compute_default_survival_curve(
    ledger: DataFrame, default_dpd: int = DEFAULT_DPD
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of loans not in default, by term and month on book.

    A loan that never defaults is right-censored at its last observed month on book. Every loan is
    at risk from origination.
    """
    survival_window = Window.partitionBy("tenure").orderBy("mob")
    at_risk_window = Window.partitionBy("tenure").orderBy(F.desc("mob"))
    return (
        ledger.groupBy("loan_id")
        .agg(
            F.max("tenure").alias("tenure"),
            F.min(F.when(is_late("dpd", default_dpd), F.col("mob"))).alias(
                "default_mob"
            ),
            F.max("mob").alias("last_mob"),
        )
        .groupBy("tenure", F.coalesce("default_mob", "last_mob").alias("mob"))
        .agg(
            F.expr("count(default_mob) AS defaults"),
            F.expr("count_if(default_mob IS NULL) AS censored"),
        )
        .withColumn(
            "at_risk", F.sum(F.expr("defaults + censored")).over(at_risk_window)
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - defaults / at_risk")).over(survival_window),
        )
        .select("tenure", "mob", "at_risk", "defaults", "censored", "survival")
    )
