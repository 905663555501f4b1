"""Default rates by borrower features as of loan origination."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal
from lendmart.schemas import LOAN_TYPES

SEGMENT_DIMENSIONS = ("occupation", "credit_mix", "payment_behaviour_spent")
MISSING_VALUE = "(missing)"
ALL_VALUES = "(all)"


def compute_segment_default_rates(
    labelled_df: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute the default rate for every combination of dimension values, with all subtotals.

    `rolled_up` is the grouping ID: a bit is set for each dimension that is aggregated over, with the
    first dimension as the most significant bit.
    """
    segment_counts_df = _count_loans_and_defaults(
        labelled_df.fillna(MISSING_VALUE, list(dimensions)), dimensions
    )
    return (
        segment_counts_df.cube(*dimensions)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(loans) AS loans"),
            F.expr("sum(defaults) AS defaults"),
        )
        .filter("loans > 0")
        .fillna(ALL_VALUES, list(dimensions))
        .selectExpr(
            "rolled_up",
            *dimensions,
            "loans",
            "defaults",
            "defaults / loans AS default_rate",
        )
    )


def compute_loan_type_default_rates(labelled_df: DataFrame) -> DataFrame:
    """Compute the default rate of borrowers holding each pair of loan types, and its lift over the overall rate.

    A type paired with itself gives the rate for that single type. Labels without financials are excluded.
    """
    loan_type_counts_df = _count_loans_and_defaults(
        labelled_df.filter("type_of_loan IS NOT NULL"), tuple(LOAN_TYPES)
    )
    pair_structs_sql = ", ".join(
        f"""struct({literal(a)} AS type_a, {literal(b)} AS type_b,
                   coalesce(sum(loans) FILTER (WHERE {a} AND {b}), 0) AS loans,
                   coalesce(sum(defaults) FILTER (WHERE {a} AND {b}), 0) AS defaults)"""
        for a, b in combinations_with_replacement(sorted(LOAN_TYPES), 2)
    )
    return (
        loan_type_counts_df.agg(
            F.expr(f"array({pair_structs_sql}) AS pairs"),
            F.expr("try_divide(sum(defaults), sum(loans)) AS overall"),
        )
        .selectExpr("inline(pairs)", "overall")
        .withColumn("default_rate", F.try_divide("defaults", "loans"))
        .withColumn("lift", F.try_divide("default_rate", "overall"))
        .drop("overall")
    )


def _count_loans_and_defaults(
    labelled_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    return labelled_df.groupBy(*group_columns).agg(
        F.expr("count(*) AS loans"), F.expr("count_if(label = 1) AS defaults")
    )
