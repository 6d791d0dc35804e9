"""Find the machine in the same room that would best have covered each machine's downtime.

The search is exact and never materializes machine pairs. Machines are compared in size-bounded
tiles (pairs of blocks), each returning only the best partner per machine. Coverage is bounded by
the candidate's uptime and the machine's downtime, so most comparisons are pruned once a good
partner is known. Machines with identical histories are deduplicated before the search. Blocks
group machines with similar start times. Two blocks are compared only if their time ranges
overlap, using only the uptime from that overlap.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_xor,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from upledger.functions.numbers import floor_quotient, quotient
from upledger.operators import spans, timeline
from upledger.operators.feed import join_location
from upledger.operators.frames import union_by_name
from upledger.operators.ranking import value_block, with_running_total
from upledger.sources.scratch import materialize

# For a machine with more uptime intervals than this, it is cheaper to look up each candidate's
# intervals in the machine's uptime than the machine's gaps in the candidate's uptime.
RESTLESS_PIECES = 4096

_TILE = ("room_id", "needy_block", "helper_block")
_MACHINE = ("room_id", "machine_id", "pieces", "first_s", "last_s", "down_seconds")
_OUTCOME = ("partner_id", "covered_seconds")
_CHOICE = (*_MACHINE, *_OUTCOME)


def standby_partners(
    feed: DataFrame,
    machines: DataFrame,
    shortlist: int = 256,
    block_pieces: int = 100_000,
) -> DataFrame:
    """Return the best partner for each machine with downtime and a room; the lowest id wins ties.

    The first pass compares each machine with its room's top ``shortlist`` machines by uptime and
    by lowest id, which covers all of a typical room. In larger rooms, a second pass compares
    machines whose match could still improve with the candidates that could improve it. Neither
    ``shortlist`` nor ``block_pieces`` affects the result.
    """
    slabs = materialize(join_location(_packed_uptime(feed), machines, "room_id"))
    histories = materialize(_summarize_histories(slabs))
    # Deduplicate identical histories: the lowest id wins every tie, and such machines cannot
    # cover each other's downtime.
    representatives = materialize(
        histories.groupBy(*histories.drop("machine_id").columns).agg(
            F.min("machine_id").alias("machine_id")
        )
    )
    uptime = slabs.select("machine_id", "slab", "times")
    top_by_uptime = _top_n_per_room(representatives, shortlist, desc("up_seconds"))
    shortlisted = materialize(
        union_by_name(
            top_by_uptime, _top_n_per_room(representatives, shortlist)
        ).distinct()
    )
    # Initialize each machine as its own partner, with zero coverage.
    needy = representatives.filter(col("down_seconds") > 0).withColumns(
        {"partner_id": col("machine_id"), "covered_seconds": lit(0).cast("bigint")}
    )
    choices = _select_best_partner(
        union_by_name(needy, _refine_partners(needy, shortlisted, uptime, block_pieces))
    )

    remaining = representatives.join(shortlisted, "machine_id", "left_anti")
    if not remaining.isEmpty():
        choices = materialize(choices)
        improvable, candidates = _prune_candidates(choices, remaining)
        choices = _select_best_partner(
            union_by_name(
                choices, _refine_partners(improvable, candidates, uptime, block_pieces)
            )
        )

    matches = representatives.join(
        choices.select("machine_id", *_OUTCOME), "machine_id"
    )
    join_keys = ["room_id", "history"]
    return histories.join(matches.select(*join_keys, *_OUTCOME), join_keys).select(
        "machine_id",
        when(col("covered_seconds") > 0, col("partner_id")).alias("partner_id"),
        "down_seconds",
        "covered_seconds",
        (col("covered_seconds") / col("down_seconds")).alias("covered_share"),
    )


def assign_blocks(histories: DataFrame, block_pieces: int) -> DataFrame:
    """Add a ``block`` of about ``block_pieces`` intervals, numbered per room by start time."""
    running_totals = with_running_total(
        histories,
        ["room_id"],
        value_block("first_s"),
        ["first_s", "machine_id"],
        "pieces",
    )
    block = quotient(col("running_total") - 1, block_pieces)
    return running_totals.select(*histories.columns, block.alias("block"))


def find_overlapping_blocks(needy: DataFrame, helpers: DataFrame) -> DataFrame:
    """Return the tiles: same-room block pairs that overlap from ``from_s`` to ``until_s``."""

    def get_block_ranges(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("room_id", col("block").alias(f"{prefix}_block")).agg(
            F.min("first_s").alias(f"{prefix}_from"),
            F.max("last_s").alias(f"{prefix}_until"),
        )

    return (
        get_block_ranges(needy, "needy")
        .join(get_block_ranges(helpers, "helper"), "room_id")
        .select(
            *_TILE,
            greatest("needy_from", "helper_from").alias("from_s"),
            least("needy_until", "helper_until").alias("until_s"),
        )
        .filter(col("from_s") < col("until_s"))
    )


def _packed_uptime(feed: DataFrame) -> DataFrame:
    """Collect uptime start and end times into one sorted array per machine and slab."""
    times = sort_array(concat(collect_list("start_s"), collect_list("end_s")))
    return (
        timeline.uptime_coverage(feed)
        .groupBy("machine_id", "slab")
        .agg(times.alias("times"), F.sum(spans.length()).alias("up_seconds"))
    )


def _summarize_histories(slabs: DataFrame) -> DataFrame:
    """Aggregate per-machine statistics, with two checksums of the uptime as ``history``."""
    first_start = F.min(array_min("times"))
    last_end = F.max(array_max("times"))
    checksums = (bit_xor(xxhash64(lit(seed), "times")) for seed in range(2))
    return slabs.groupBy("room_id", "machine_id").agg(
        F.sum(quotient(size("times"), 2)).alias("pieces"),
        F.sum("up_seconds").alias("up_seconds"),
        first_start.alias("first_s"),
        last_end.alias("last_s"),
        (last_end - first_start - F.sum("up_seconds")).alias("down_seconds"),
        array(*checksums).alias("history"),
    )


def _top_n_per_room(df: DataFrame, n: int, *order: Column) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("room_id").orderBy(*order, "machine_id")
    )
    return df.withColumn("place", rank).filter(col("place") <= n).drop("place")


def _prune_candidates(
    choices: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the matches that could still improve and the candidates that could improve them."""
    room_bounds = candidates.groupBy("room_id").agg(
        F.max("up_seconds").alias("most_uptime"), F.min("machine_id").alias("least_id")
    )
    upper_bound = least("most_uptime", "down_seconds")
    covered = col("covered_seconds")
    loses_tie = (upper_bound == covered) & (col("least_id") < col("partner_id"))
    improvable = materialize(
        choices.join(room_bounds, "room_id")
        .filter((upper_bound > covered) | loses_tie)
        .select(*_CHOICE)
    )
    min_coverage = improvable.groupBy("room_id").agg(F.min(covered).alias("to_beat"))
    eligible = candidates.join(min_coverage, "room_id").filter(
        col("up_seconds") >= col("to_beat")
    )
    return improvable, materialize(eligible.drop("to_beat"))


def _refine_partners(
    needy: DataFrame, helpers: DataFrame, uptime: DataFrame, block_pieces: int
) -> DataFrame:
    """Return each ``needy`` machine's best match per tile after evaluating the ``helpers``."""
    needy, helpers = (
        materialize(assign_blocks(df, block_pieces)) for df in (needy, helpers)
    )
    tiles = find_overlapping_blocks(needy, helpers)

    def to_slab(second: Column | str) -> Column:
        return floor_quotient(second, spans.SLAB_SECONDS)

    # Always include a machine's first and last slab to preserve the time range that bounds its
    # downtime.
    slab = col("slab")
    is_required = slab.between(to_slab("from_s"), to_slab("until_s")) | slab.isin(
        to_slab("first_s"), to_slab(col("last_s") - 1)
    )

    def group_by_tile(df: DataFrame, block_col: str) -> GroupedData:
        assignments = df.withColumnRenamed("block", block_col).join(
            tiles, ["room_id", block_col]
        )
        tile_uptime = uptime.join(assignments, "machine_id").filter(is_required)
        # Both sides of the cogroup come from one table; re-alias the columns to avoid ambiguity.
        return tile_uptime.toDF(*tile_uptime.columns).groupBy(*_TILE)

    cogrouped = group_by_tile(needy, "needy_block").cogroup(
        group_by_tile(helpers, "helper_block")
    )
    return cogrouped.applyInArrow(
        _search_tile, ", ".join(f"{name} bigint" for name in _CHOICE)
    )


def _select_best_partner(choices: DataFrame) -> DataFrame:
    sort_key = struct(-col("covered_seconds"), "partner_id")
    return choices.groupBy(*_MACHINE).agg(
        min_by("partner_id", sort_key).alias("partner_id"),
        F.max("covered_seconds").alias("covered_seconds"),
    )


class _CumulativeUptime:
    """One machine's cumulative uptime, which is piecewise linear in time."""

    def __init__(self, times: np.ndarray):
        self.times = times.astype(float)
        self.pieces = self.times.reshape(-1, 2)
        self.gaps = self.times[1:-1].reshape(-1, 2)
        increments = np.zeros(len(times))
        increments[1::2] = times[1::2] - times[::2]
        self._cumulative = increments.cumsum()

    def within(self, periods: np.ndarray) -> np.ndarray:
        """Return the seconds of uptime in each (start, end) period."""
        cumulative = np.interp(periods, self.times, self._cumulative)
        return cumulative[:, 1] - cumulative[:, 0]


def _search_tile(needy: pa.Table, helpers: pa.Table) -> pa.Table:
    """Evaluate candidates by descending uptime, skipping matches that they cannot improve."""
    if not needy.num_rows or not helpers.num_rows:
        return needy.select(_CHOICE).slice(0, 0)
    choices, uptimes = _unpack_uptime(needy, _CHOICE)
    partner_ids = choices["partner_id"]
    covered = choices["covered_seconds"]
    time_ranges = np.array([uptime.times[[0, -1]] for uptime in uptimes])
    interval_counts = np.array([len(uptime.pieces) for uptime in uptimes])
    is_fragmented = interval_counts > RESTLESS_PIECES
    gap_machine_idx = np.repeat(np.arange(len(uptimes)), interval_counts - 1)
    gaps = np.concatenate([uptime.gaps for uptime in uptimes])[
        ~is_fragmented[gap_machine_idx]
    ]
    gap_machine_idx = gap_machine_idx[~is_fragmented[gap_machine_idx]]

    def improves_match(seconds: np.ndarray, helper_id: int) -> np.ndarray:
        return (seconds > covered) | (
            (seconds == covered) & (seconds > 0) & (helper_id < partner_ids)
        )

    candidates, helper_uptimes = _unpack_uptime(helpers, ("machine_id", "up_seconds"))
    for index in np.argsort(-candidates["up_seconds"], kind="stable"):
        helper_id, helper_uptime = (
            candidates["machine_id"][index],
            helper_uptimes[index],
        )
        uptime_in_range = helper_uptime.within(time_ranges)
        can_improve = improves_match(
            np.minimum(choices["down_seconds"], uptime_in_range), helper_id
        )
        gap_idx = np.flatnonzero(can_improve[gap_machine_idx])
        seconds = np.bincount(
            gap_machine_idx[gap_idx], helper_uptime.within(gaps[gap_idx]), len(uptimes)
        )
        for machine_idx in np.flatnonzero(can_improve & is_fragmented):
            seconds[machine_idx] = (
                uptime_in_range[machine_idx]
                - uptimes[machine_idx].within(helper_uptime.pieces).sum()
            )
        is_better = improves_match(seconds, helper_id)
        partner_ids[is_better], covered[is_better] = helper_id, seconds[is_better]
    return pa.table(choices)


def _unpack_uptime(
    slabs: pa.Table, columns: Sequence[str]
) -> tuple[dict[str, np.ndarray], list[_CumulativeUptime]]:
    """Return each machine's values for ``columns`` and its cumulative uptime across all slabs."""
    slabs = slabs.sort_by([("machine_id", "ascending"), ("slab", "ascending")])
    _, first_rows = np.unique(slabs["machine_id"].to_numpy(), return_index=True)
    times = slabs["times"].combine_chunks()
    times_by_machine = np.split(
        times.values.to_numpy(), times.offsets.to_numpy()[first_rows[1:]]
    )
    values = {name: slabs[name].to_numpy()[first_rows] for name in columns}
    return values, list(map(_CumulativeUptime, times_by_machine))
