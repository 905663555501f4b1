"""Exposure by borrower. Pooled accounts are included in full; map-side aggregation reduces them like any other key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.delinquency import is_late
from lendmart.functions.sqltext import finite_or_null
from lendmart.operators.joins import as_of_join
from lendmart.operators.ranks import running_totals
from lendmart.schemas import CUSTOMER_KEY, SNAPSHOT_DATE


def customer_exposure(ledger: DataFrame) -> DataFrame:
    """Aggregate balances by customer and month, and identify each customer's most delinquent loan.

    `cross_default_balance` is the balance on performing loans of a customer who is delinquent on another.
    """
    return (
        ledger.filter("customer_id IS NOT NULL")
        .withColumn("late", is_late())
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("count_if(late) AS late_loans"),
            F.expr("sum(balance) AS balance"),
            F.expr("sum(overdue_amt) AS overdue_amt"),
            F.expr("max(dpd) AS worst_dpd"),
            F.expr(
                "min(IF(dpd IS NULL, NULL, struct(-dpd, loan_id))).loan_id AS worst_loan_id"
            ),
            F.expr(
                "IF(count_if(late) > 0, sum(IF(late, 0, balance)), 0) AS cross_default_balance"
            ),
        )
    )


def rank_top_overdue_customers(ledger: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` customers by overdue amount per month; credit on one loan does not offset another.

    Spark keeps only the first `top_n` rows per month in each task before the shuffle.
    """
    rank_window = Window.partitionBy(SNAPSHOT_DATE).orderBy(
        F.desc("overdue_amt"), "customer_id"
    )
    return (
        ledger.filter("customer_id IS NOT NULL AND overdue_amt > 0")
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.sum("overdue_amt").alias("overdue_amt"),
            F.count("*").alias("overdue_loans"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(SNAPSHOT_DATE, "place", "customer_id", "overdue_amt", "overdue_loans")
    )


def with_latest_profile(
    customer_months_df: DataFrame, validated_features: DataFrame
) -> DataFrame:
    """Add the occupation and credit mix from the customer's latest features as of each month."""
    profiles_df = validated_features.selectExpr(
        "customer_id", f"{SNAPSHOT_DATE} AS known", "occupation", "credit_mix"
    )
    return as_of_join(
        customer_months_df, profiles_df, "customer_id", SNAPSHOT_DATE, "known"
    ).drop("known")


def compute_exposure_concentration(exposure_df: DataFrame) -> DataFrame:
    """Compute monthly borrower concentration: largest and top 1% shares, HHI and exact Gini coefficient.

    Takes the output of `customer_exposure` and includes only customers with a positive balance.
    """
    balance_counts_df = (
        exposure_df.filter(f"{finite_or_null('balance')} > 0")
        .groupBy(SNAPSHOT_DATE, "balance")
        .agg(F.expr("count(*) AS ties"))
    )
    # In ascending balance order, tied customers occupy consecutive ranks ending at `ties_through`.
    top_percent_count_sql = "greatest(least(ties, ties_through - ties_total + (ties_total + 99) DIV 100), 0)"
    gini_weight_sql = "double(ties) * (2 * ties_through - ties - ties_total)"
    total_balance_sql = "sum(ties * balance)"
    return (
        running_totals(balance_counts_df, [SNAPSHOT_DATE], "balance", ["ties"])
        .groupBy(SNAPSHOT_DATE)
        .agg(
            F.expr("sum(ties) AS customers"),
            F.expr(f"{total_balance_sql} AS total_balance"),
            F.expr(f"max(balance) / {total_balance_sql} AS largest_share"),
            F.expr(
                f"sum({top_percent_count_sql} * balance) / {total_balance_sql} AS top_percent_share"
            ),
            F.expr(
                f"sum(ties * balance * balance) / pow({total_balance_sql}, 2) AS hhi"
            ),
            F.expr(
                f"sum({gini_weight_sql} * balance) / (sum(ties) * {total_balance_sql}) AS gini"
            ),
        )
    )
