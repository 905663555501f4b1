"""Days-past-due bucket reports: loan distribution, roll rates and delinquency forecasts."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.delinquency import DPD_BUCKETS, dpd_bucket
from lendmart.runtime import create_local_dataframe, materialize
from lendmart.schemas import SNAPSHOT_DATE

# State of a loan with no row in a month, either because it has ended or because the row is missing.
ABSENT_STATE = "absent"
STATES = (*DPD_BUCKETS, ABSENT_STATE)

AMOUNT_COLUMNS = ("balance", "overdue_amt", "due_amt", "paid_amt")


def compute_delinquency_buckets(ledger: DataFrame) -> DataFrame:
    """Aggregate loan counts and amounts by month and bucket, with collection rate and balance share."""
    return (
        ledger.groupBy(SNAPSHOT_DATE, dpd_bucket().alias("bucket"))
        .agg(
            F.count("*").alias("loans"),
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
        )
        .withColumns(
            {
                "collection_rate": F.try_divide("paid_amt", "due_amt"),
                "balance_share": F.try_divide(
                    "balance", F.sum("balance").over(Window.partitionBy(SNAPSHOT_DATE))
                ),
            }
        )
    )


def compute_bucket_transitions(ledger: DataFrame) -> DataFrame:
    """Add each row's current bucket (`from_bucket`) and the loan's bucket one month later (`to_bucket`)."""
    loan_window = Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)
    has_next_month = F.lead(SNAPSHOT_DATE).over(loan_window) == F.add_months(
        SNAPSHOT_DATE, 1
    )
    return ledger.withColumn("from_bucket", dpd_bucket()).withColumn(
        "to_bucket",
        F.when(has_next_month, F.lead("from_bucket").over(loan_window)).otherwise(
            ABSENT_STATE
        ),
    )


def compute_roll_rates(ledger: DataFrame, last_month: date) -> DataFrame:
    """Compute the share of each bucket's loans that is in each bucket one month later.

    Transitions are dated by their starting month, so the ledger's last month has none.
    """
    from_bucket_window = Window.partitionBy(SNAPSHOT_DATE, "from_bucket")
    return (
        compute_bucket_transitions(ledger)
        .filter(F.col(SNAPSHOT_DATE) < last_month)
        .groupBy(SNAPSHOT_DATE, "from_bucket", "to_bucket")
        .agg(F.count("*").alias("loans"), F.sum("balance").alias("balance"))
        .withColumn(
            "roll_rate", F.col("loans") / F.sum("loans").over(from_bucket_window)
        )
    )


def build_transition_matrix(transitions_df: DataFrame) -> np.ndarray:
    """Build the monthly transition matrix over `STATES` from a small DataFrame of `loans` counts per transition.

    A state with no observed outgoing transitions is treated as absorbing.
    """
    counts = np.zeros((len(STATES), len(STATES)))
    for row in transitions_df.collect():
        counts[STATES.index(row.from_bucket), STATES.index(row.to_bucket)] += row.loans
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def forecast_delinquency(
    ledger: DataFrame, last_month: date, horizon: int = 12
) -> DataFrame:
    """Forecast the bucket distribution of each cohort's open loans using roll rates pooled over all months.

    The model is a Markov chain with the same transition probabilities for all cohorts and steps.
    """
    is_open = F.col(SNAPSHOT_DATE) == last_month
    counts_df = (
        compute_bucket_transitions(ledger.filter(F.col(SNAPSHOT_DATE) <= last_month))
        .groupBy(
            "from_bucket",
            F.when(~is_open, F.col("to_bucket")).alias("to_bucket"),
            F.when(is_open, F.trunc("loan_start_date", "month")).alias("cohort"),
        )
        .agg(F.count("*").alias("loans"))
    )
    counts_df = materialize(counts_df, "bucket-counts")

    transition_matrix = build_transition_matrix(
        counts_df.filter("to_bucket IS NOT NULL")
    )
    probability_rows = [
        (STATES[from_index], months_ahead, STATES[to_index], float(probability))
        for months_ahead in range(1, horizon + 1)
        for (from_index, to_index), probability in np.ndenumerate(
            np.linalg.matrix_power(transition_matrix, months_ahead)
        )
    ]
    schema = "from_bucket string, months_ahead int, state string, chance double"
    return (
        counts_df.filter("cohort IS NOT NULL")
        .join(
            F.broadcast(
                create_local_dataframe(ledger.sparkSession, probability_rows, schema)
            ),
            "from_bucket",
        )
        .groupBy("cohort", "months_ahead", "state")
        .agg(F.expr("sum(loans * chance) AS expected_loans"))
    )
