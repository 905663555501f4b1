"""Assign each slot to the most urgent released job, computing the schedule in parallel.

Simulating slot by slot would run the whole schedule in a single task. However, more urgent jobs never
wait for less urgent ones, so the k most urgent jobs together occupy exactly the slots at which a simple
queue holding only those jobs is non-empty. That can be computed with a running sum and a running
minimum. Evaluating it for seven values of k determines which eighth of the jobs each slot serves.
Each eighth is then an independent subproblem over its own slots, repeated until single jobs remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.runtime import materialize

DIGIT_BITS = 3
QUEUES = range((1 << DIGIT_BITS) - 1)

# A task processes chunks (`stretch`) of about 2 ** STRETCH_BITS jobs and slots. Must be a multiple of DIGIT_BITS.
STRETCH_BITS = 15


def assign_slots(jobs: DataFrame, count: int) -> DataFrame:
    """Return the `slot` for each `priority`, given jobs with a `release` slot and priorities 0 to `count` - 1.

    The lowest priority value is the most urgent. Jobs must be released fast enough to fill every slot.
    """
    # Resolve the priority that each slot serves one digit at a time, most significant first.
    slots = jobs.sparkSession.range(count).selectExpr(
        "0L AS priority", "id AS time", "true AS is_slot"
    )
    events = slots.union(jobs.selectExpr("priority", "release", "false"))
    for shift in reversed(range(0, max(count - 1, 0).bit_length(), DIGIT_BITS)):
        events = events.withColumn(
            "group", F.shiftright("priority", shift + DIGIT_BITS)
        )
        if shift < STRETCH_BITS:
            # Each group now fits in one chunk, so the remaining iterations share a single shuffle.
            if "stretch" not in events.columns:
                events = events.withColumn(
                    "stretch", F.shiftright("priority", STRETCH_BITS)
                ).repartition("stretch")
            balances = _with_running_balance(events, shift).withColumns(
                {f"backlog_{queue}": F.lit(0) for queue in QUEUES}
            )
            events = _with_next_digit(balances, shift)
        else:
            balances = _with_running_balance(
                events.withColumn("stretch", F.shiftright("time", STRETCH_BITS)), shift
            )
            refined_events = _with_next_digit(
                balances.join(_compute_backlogs(balances), ["stretch", "group"]), shift
            )
            events = materialize(refined_events.drop("stretch"), "slots")
    return events.filter("is_slot").selectExpr("priority", "time AS slot")


def _with_running_balance(events: DataFrame, shift: int) -> DataFrame:
    """Add each queue's running balance (jobs minus slots) and its prior minimum. Queue q holds jobs with digit <= q."""
    event_window = Window.partitionBy("stretch", "group").orderBy(
        "time", "is_slot", "priority"
    )
    digit_expr = f"shiftright(priority, {shift}) & {len(QUEUES)}"
    deltas = {
        queue: F.expr(f"IF(is_slot, -1, int(({digit_expr}) <= {queue}))")
        for queue in QUEUES
    }
    inclusive_window, exclusive_window = (
        event_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    balances = events.withColumns(
        {
            f"walk_{queue}": F.sum(deltas[queue]).over(inclusive_window)
            for queue in QUEUES
        }
    )
    return balances.withColumns(
        {
            f"low_{queue}": F.min(f"walk_{queue}").over(exclusive_window)
            for queue in QUEUES
        }
    )


def _compute_backlogs(balances: DataFrame) -> DataFrame:
    """Return the number of jobs waiting in each queue at the start of each chunk of a group."""
    totals = (
        F.expr(
            f"max_by(walk_{queue}, struct(time, is_slot, priority)) AS total_{queue}"
        )
        for queue in QUEUES
    )
    chunk_minima = (F.min(f"walk_{queue}").alias(f"dip_{queue}") for queue in QUEUES)
    prior_chunks = (
        Window.partitionBy("group")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_balances = {
        f"start_{queue}": F.coalesce(
            F.sum(f"total_{queue}").over(prior_chunks), F.lit(0)
        )
        for queue in QUEUES
    }
    prior_minima = {
        queue: F.least(
            F.min(F.expr(f"start_{queue} + dip_{queue}")).over(prior_chunks), F.lit(0)
        )
        for queue in QUEUES
    }
    backlogs = (
        (F.col(f"start_{queue}") - prior_minima[queue]).alias(f"backlog_{queue}")
        for queue in QUEUES
    )
    chunk_stats = balances.groupBy("stretch", "group").agg(*totals, *chunk_minima)
    return chunk_stats.withColumns(start_balances).select("stretch", "group", *backlogs)


def _with_next_digit(balances: DataFrame, shift: int) -> DataFrame:
    """Set each slot's next priority digit to the number of empty queues (those whose balance hits a new minimum)."""
    empty_count_expr = " + ".join(
        f"bigint(walk_{queue} < least(low_{queue}, -backlog_{queue}))"
        for queue in QUEUES
    )
    return balances.selectExpr(
        f"priority + shiftleft({empty_count_expr}, {shift}) AS priority",
        "time",
        "is_slot",
        "stretch",
    )
