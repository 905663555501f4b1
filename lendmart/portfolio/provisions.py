"""Expected credit loss (ECL) provisions for open loans."""

from __future__ import annotations

import json
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.delinquency import DEFAULT_DPD, LATE_DPD, dpd_bucket
from lendmart.functions.sqltext import finite_or_null
from lendmart.portfolio.buckets import (
    ABSENT_STATE,
    STATES,
    compute_bucket_transitions,
    build_transition_matrix,
)
from lendmart.runtime import materialize
from lendmart.schemas import SNAPSHOT_DATE

DEFAULTED_STATE_INDEX = STATES.index("90+")

# The ledger has no recovery data, so loss given default (LGD) is an assumption.
LOSS_GIVEN_DEFAULT = 0.6

# Horizons in months: the minimum time from a missed installment to default, and the cap for performing loans.
SHORTEST_HORIZON, SOUND_HORIZON = 3, 12

# Loans with a longer remaining term are flagged but still provisioned normally.
MAX_PLAUSIBLE_TERM_MONTHS = 600

# Enough bits to hold the difference between any two 32-bit integers.
HORIZON_BITS = 33


def compute_expected_credit_loss(
    ledger_df: DataFrame,
    last_month: date,
    loss_given_default: float = LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Compute ECL for each loan open in `last_month` as exposure * probability of default * LGD.

    Stage 1 loans are under 30 days past due and use a horizon of up to 12 months. Stage 2 loans are
    delinquent or have unknown DPD and use their full remaining term, uncapped; `implausible_term`
    flags those that need review. Stage 3 loans have defaulted. The probability of reaching 90 days
    past due is estimated from `compute_observed_transitions`. Negative or infinite balances count
    as zero exposure.
    """
    snapshot_date = F.col(SNAPSHOT_DATE)
    id_cols = ("loan_id", "customer_id")
    ledger_df = ledger_df.filter(snapshot_date <= last_month).select(
        *id_cols, SNAPSHOT_DATE, "tenure", "mob", "dpd", "balance"
    )
    ledger_df = materialize(ledger_df, "ledger")
    transitions_df = compute_observed_transitions(ledger_df).filter(
        snapshot_date < last_month
    )
    transition_matrix = build_transition_matrix(
        transitions_df.groupBy("from_bucket", "to_bucket").agg(
            F.expr("count(*) AS loans")
        )
    )
    # Make default an absorbing state, so it counts even if the loan later cures.
    transition_matrix[DEFAULTED_STATE_INDEX] = np.eye(len(STATES))[
        DEFAULTED_STATE_INDEX
    ]

    remaining_term = f"greatest(bigint(tenure) - mob, {SHORTEST_HORIZON})"
    loans_df = (
        ledger_df.filter(snapshot_date == last_month)
        .withColumn("bucket", dpd_bucket())
        .withColumn(
            "stage",
            F.expr(
                f"CASE WHEN dpd >= {DEFAULT_DPD} THEN 3 WHEN dpd < {LATE_DPD} THEN 1 ELSE 2 END"
            ),
        )
        .withColumn(
            "horizon",
            F.expr(
                f"IF(stage = 1, least({remaining_term}, {SOUND_HORIZON}), {remaining_term})"
            ),
        )
        .withColumn(
            "implausible_term",
            F.expr(f"{remaining_term} > {MAX_PLAUSIBLE_TERM_MONTHS}"),
        )
        .withColumn("exposure", F.expr(f"greatest({finite_or_null('balance')}, 0D)"))
    )
    state_index = F.array_position(F.lit(list(STATES)), F.col("bucket")).cast("int")
    default_prob = F.element_at(
        _compute_default_probabilities(transition_matrix, F.col("horizon")), state_index
    )
    default_probs_df = (
        loans_df.select("bucket", "horizon")
        .distinct()
        .withColumn("default_chance", default_prob)
    )
    return (
        loans_df.join(materialize(default_probs_df, "chances"), ["bucket", "horizon"])
        .select(
            *id_cols,
            "bucket",
            "stage",
            "horizon",
            "implausible_term",
            "exposure",
            "default_chance",
        )
        .withColumn(
            "expected_loss",
            F.col("exposure") * F.col("default_chance") * loss_given_default,
        )
    )


def compute_observed_transitions(ledger_df: DataFrame) -> DataFrame:
    """Filter `compute_bucket_transitions` to the transitions used to estimate default risk.

    A loan that closes before maturity transitions to the absent state. Exits at maturity are
    excluded because the horizon already ends there. The month before a ledger gap is also excluded
    because its outcome is unobserved.
    """
    has_later_snapshot = (
        F.lead(SNAPSHOT_DATE)
        .over(Window.partitionBy("loan_id").orderBy(SNAPSHOT_DATE))
        .isNotNull()
    )
    transitions_df = compute_bucket_transitions(ledger_df).withColumn(
        "comes_back", has_later_snapshot
    )
    return transitions_df.filter(
        f"to_bucket <> '{ABSENT_STATE}' OR (mob < tenure AND NOT comes_back)"
    ).drop("comes_back")


def _compute_default_probabilities(
    transition_matrix: np.ndarray, horizon: Column
) -> Column:
    """Compute each state's probability of default within `horizon` months, using exponentiation by squaring."""
    powers = [transition_matrix]
    while len(powers) < HORIZON_BITS:
        squared = powers[-1] @ powers[-1]
        powers.append(squared / squared.sum(axis=1, keepdims=True))
    powers = F.from_json(
        F.lit(json.dumps(np.array(powers).tolist())), "array<array<array<double>>>"
    )

    def apply_transition(probabilities: Column, matrix: Column) -> Column:
        products = F.transform(
            matrix, lambda row: F.zip_with(row, probabilities, lambda x, y: x * y)
        )
        return F.transform(
            products, lambda row: F.aggregate(row, F.lit(0.0), lambda acc, x: acc + x)
        )

    return F.aggregate(
        F.filter(powers, lambda _, bit: F.getbit(horizon, bit) == 1),
        F.from_json(
            F.lit(json.dumps(np.eye(len(STATES))[DEFAULTED_STATE_INDEX].tolist())),
            "array<double>",
        ),
        apply_transition,
    )
