"""Markov chain of daily machine states: off, brief, partial and full."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    greatest,
    inline,
    lead,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from upledger.functions.clock import DAY, HOUR
from upledger.functions.numbers import sum_if
from upledger.operators import timeline
from upledger.operators.feed import with_inventory

STATES = ("off", "brief", "partial", "full")
OFF, BRIEF, PARTIAL, FULL = INDEXES = range(len(STATES))


def transitions(
    feed: DataFrame, machines: DataFrame, days_ahead: int = 30
) -> DataFrame:
    """Return transition counts and probabilities per machine kind and pair of states.

    ``chance`` is the one-day probability and ``chance_<days_ahead>_days`` is the probability after
    ``days_ahead`` days. A state with no observed outgoing transitions is treated as absorbing.
    """
    days = with_inventory(
        _with_next_state(timeline.machine_days(feed)), machines, "kind"
    )
    counts = (
        _count_transitions(days)
        .groupBy("kind")
        .agg(_build_matrix(_transition_count).alias("counts"))
    )
    chain = counts.withColumn("step", transform("counts", _transition_probabilities))
    remaining_steps = array_repeat(lit(0), days_ahead - 1)
    n_step_matrix = aggregate(
        remaining_steps, "step", lambda acc, _: _advance_one_day(acc)
    )
    chain = chain.withColumn("ahead", n_step_matrix)
    source, target = col("source"), col("target")
    return (
        chain.select("*", posexplode(lit(list(STATES))).alias("source", "from_state"))
        .select("*", posexplode(lit(list(STATES))).alias("target", "to_state"))
        .select(
            "kind",
            "from_state",
            "to_state",
            col("counts")[source][target].alias("transitions"),
            col("step")[source][target].alias("chance"),
            col("ahead")[source][target].alias(f"chance_{days_ahead}_days"),
        )
    )


def _with_next_state(days: DataFrame) -> DataFrame:
    """Return each day's ``state``, the state on the machine's next active day, and the gap."""
    by_day = Window.partitionBy("machine_id").orderBy("day_no")
    seconds = col("up_seconds")
    state = when(seconds < HOUR, BRIEF).when(seconds < DAY, PARTIAL).otherwise(FULL)
    return days.select(
        "machine_id",
        state.alias("state"),
        lead(state).over(by_day).alias("next_state"),
        (lead("day_no").over(by_day) - col("day_no") - 1).alias("off_days"),
    )


def _count_transitions(state_pairs: DataFrame) -> DataFrame:
    """Count state transitions per kind. Off days have no rows and are inferred from the gaps."""
    state = col("state")
    next_state = col("next_state")
    off = lit(OFF)
    off_days = col("off_days")

    def build_transition(source: Column, target: Column, count: Column) -> Column:
        count = count.cast("bigint")
        return struct(
            source.alias("source"), target.alias("target"), count.alias("times")
        )

    transition_structs = array(
        build_transition(state, next_state, off_days == 0),
        build_transition(state, off, off_days > 0),
        build_transition(off, off, greatest(off_days - 1, lit(0))),
        build_transition(off, next_state, off_days > 0),
    )
    return (
        state_pairs.select("kind", inline(transition_structs))
        .groupBy("kind", "source", "target")
        .agg(F.sum("times").alias("times"))
    )


def _build_matrix(cell_fn: Callable[[int, int], Column]) -> Column:
    return array(
        *(array(*(cell_fn(row, column) for column in INDEXES)) for row in INDEXES)
    )


def _transition_count(source: int, target: int) -> Column:
    return sum_if((col("source") == source) & (col("target") == target), "times")


def _transition_probabilities(counts: Column, source: Column) -> Column:
    total = sum(counts[target] for target in INDEXES)

    def to_probability(count: Column, target: Column) -> Column:
        return coalesce(try_divide(count, total), (source == target).cast("double"))

    return transform(counts, to_probability)


def _advance_one_day(probabilities: Column) -> Column:
    """Multiply a probability matrix by the one-day transition matrix."""
    step_matrix = col("step")

    def multiply_row(row: Column) -> Column:
        return transform(
            row, lambda _, j: sum(row[k] * step_matrix[k][j] for k in INDEXES)
        )

    return transform(probabilities, multiply_row)
