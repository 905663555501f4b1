"""Predict which non-delinquent loans will fall into arrears next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.features.customers import burden
from lendmart.models.preparation import CUSTOMER_INPUTS, ModelInputs
from lendmart.models.risk import TrainingSet
from lendmart.operators.joins import as_of_join
from lendmart.runtime import materialize
from lendmart.schemas import FEATURES, LOAN_KEY, SNAPSHOT_DATE

LOAN_INPUTS = ModelInputs(
    numbers={
        "mob": "mob",
        "tenure": "tenure",
        "share_behind": "share_behind",
        "installment_to_salary": burden(
            "try_divide(loan_amt, tenure)", "monthly_inhand_salary"
        ),
    },
    categories=("was_ever_behind", "was_just_behind", "is_ahead", "is_new"),
)


def build_non_delinquent_samples(validated_ledger_df: DataFrame) -> DataFrame:
    """Return the rows not in arrears, with payment history features and next month's outcome as `label`.

    The label is 1 if the loan is in arrears the following month, and null if it has no row for that month.
    """
    loan_window = Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)
    has_next_month = F.lead(SNAPSHOT_DATE).over(loan_window) == F.add_months(
        SNAPSHOT_DATE, 1
    )
    window_columns = {
        "label": F.when(has_next_month, F.lead("behind").over(loan_window)),
        "share_behind": F.avg("behind").over(loan_window),
        "was_just_behind": F.lag("behind", 1, 0).over(loan_window),
    }
    return (
        validated_ledger_df.withColumn("behind", F.expr("int(overdue_amt > 0)"))
        .withColumns(window_columns)
        .filter("behind = 0")
        .selectExpr(
            *(*LOAN_KEY, "customer_id", "mob", "tenure", "loan_amt", *window_columns),
            "share_behind > 0 AS was_ever_behind",
            "overdue_amt < 0 AS is_ahead",
            "mob = 0 AS is_new",
        )
    )


def compute_early_warning_scores(
    validated_ledger_df: DataFrame, validated_features_df: DataFrame, cutoff: date
) -> DataFrame:
    """Train on samples before the cutoff and score the rest, including their `outcome` where known.

    Features are point-in-time: each sample uses only its loan history and the latest customer features as of its date.
    """
    customer_features_df = validated_features_df.selectExpr(
        "customer_id", f"{SNAPSHOT_DATE} AS feature_date", *FEATURES
    )
    samples_df = materialize(build_non_delinquent_samples(validated_ledger_df), "cases")
    samples_df = materialize(
        as_of_join(
            samples_df,
            customer_features_df,
            "customer_id",
            SNAPSHOT_DATE,
            "feature_date",
        ),
        "cases",
    )
    is_before_cutoff = F.col(SNAPSHOT_DATE) < cutoff
    model = TrainingSet.of(
        samples_df.filter(is_before_cutoff).filter("label IS NOT NULL"),
        CUSTOMER_INPUTS | LOAN_INPUTS,
    ).fit()
    return model.score(
        samples_df.filter(~is_before_cutoff), [*LOAN_KEY, "label"]
    ).withColumnRenamed("label", "outcome")
