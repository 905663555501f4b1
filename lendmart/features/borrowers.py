"""Point-in-time features of a borrower's repayment history as of each loan's start date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.delinquency import is_late
from lendmart.operators.joins import as_of_join
from lendmart.runtime import materialize
from lendmart.schemas import SNAPSHOT_DATE


def build_borrower_history_features(validated_ledger: DataFrame) -> DataFrame:
    """For each loan, aggregate its customer's ledger rows dated strictly before the loan's start.

    Monthly running aggregates are computed once per customer and attached to loans with an as-of join.
    Cost therefore scales with rows rather than row pairs, even for a pooled account with millions of loans.
    """
    loan_window = Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE)
    loan_customer_window = Window.partitionBy("loan_id", "customer_id").orderBy(
        SNAPSHOT_DATE
    )
    loan_months = (
        validated_ledger.withColumn("late", is_late())
        .withColumn("opens_loan", F.row_number().over(loan_window) == 1)
        .select(
            *(
                "loan_id",
                "customer_id",
                "loan_start_date",
                SNAPSHOT_DATE,
                "dpd",
                "paid_amt",
                "late",
                "opens_loan",
            ),
            (F.row_number().over(loan_customer_window) == 1).alias("first_seen"),
            (
                F.col("late") & (F.count_if("late").over(loan_customer_window) == 1)
            ).alias("first_late"),
        )
    )
    loan_months = materialize(loan_months, "loan-months")

    customer_window = Window.partitionBy("customer_id").orderBy(SNAPSHOT_DATE)
    customer_history = (
        loan_months.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", SNAPSHOT_DATE)
        .agg(
            F.expr("count_if(first_seen) AS loans"),
            F.expr("count_if(first_late) AS late_loans"),
            F.expr("max(dpd) AS dpd"),
            F.expr("max(IF(late, snapshot_date, NULL)) AS late_date"),
            F.expr("sum(paid_amt) AS paid"),
        )
        .select(
            "customer_id",
            SNAPSHOT_DATE,
            F.sum("loans").over(customer_window).alias("prior_loans"),
            F.sum("late_loans").over(customer_window).alias("prior_late_loans"),
            F.max("dpd").over(customer_window).alias("worst_prior_dpd"),
            F.max("late_date").over(customer_window).alias("last_late_date"),
            F.sum("paid").over(customer_window).alias("prior_paid"),
        )
    )
    loans = loan_months.filter("opens_loan").select(
        "loan_id", "customer_id", "loan_start_date"
    )
    sum_columns = ("prior_loans", "prior_late_loans", "prior_paid")
    return (
        as_of_join(
            loans,
            customer_history,
            "customer_id",
            "loan_start_date",
            SNAPSHOT_DATE,
            strictly_before=True,
        )
        .drop(SNAPSHOT_DATE)
        .withColumns({name: F.expr(f"coalesce({name}, 0)") for name in sum_columns})
    )
