"""Label coverage and feature staleness reports for the training data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.delinquency import is_late
from lendmart.functions.sqltext import literal
from lendmart.months import month_index
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition
from lendmart.plans.validation import validated_ledger
from lendmart.schemas import CLICK_MEASURES


def compute_label_coverage(
    ledger_df: DataFrame,
    last_month: date,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> DataFrame:
    """Count loans in the silver ledger by cohort and labelling outcome.

    A loan is 'labelled' if it is included in training, 'quarantined' if it has conflicting rows at
    the label's month on book, 'too_old' if it first appears after that month, 'row_missing' if it
    appears only before and after it, 'too_young' if it is still open in `last_month`, and
    'ended_early' otherwise. `late_rate` is the fraction of loans that were ever delinquent. If it
    differs between outcomes, the labelled loans are a biased sample of the portfolio.
    """
    mob = definition.mob
    outcome_sql = f"""CASE WHEN bool_or(mob = {mob}) THEN 'quarantined'
                       WHEN min(mob) > {mob} THEN 'too_old'
                       WHEN max(mob) > {mob} THEN 'row_missing'
                       WHEN max(snapshot_date) = {literal(last_month)} THEN 'too_young'
                       ELSE 'ended_early' END"""
    labelled_df = (
        validated_ledger(ledger_df, mob)
        .select("loan_id", F.lit("labelled").alias("trusted"))
        .distinct()
    )
    return (
        ledger_df.filter("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(
            F.trunc(F.min("loan_start_date"), "month").alias("cohort"),
            F.expr(outcome_sql).alias("outcome"),
            F.bool_or(is_late("dpd", definition.dpd)).alias("late"),
        )
        .join(labelled_df, "loan_id", "left")
        .groupBy("cohort", F.coalesce("trusted", "outcome").alias("outcome"))
        .agg(F.expr("count(*) AS loans"), F.expr("count_if(late) AS late_loans"))
        .withColumn("late_rate", F.expr("late_loans / loans"))
    )


def compute_feature_staleness(labelled_df: DataFrame) -> DataFrame:
    """Aggregate labels by feature age in months at loan origination; the age is null if there are no features.

    Shows how much of the training data relies on stale or incomplete features, and whether those
    loans have a different default rate.
    """
    feature_age_months = month_index("loan_start_date") - month_index("feature_date")
    return labelled_df.groupBy(feature_age_months.alias("months_old")).agg(
        F.expr("count(*) AS loans"),
        F.expr("count(type_of_loan) AS with_financials"),
        F.expr(f"count(coalesce({', '.join(CLICK_MEASURES)})) AS with_clickstream"),
        F.expr("count_if(label = 1) AS defaults"),
        F.expr("avg(label) AS default_rate"),
    )
