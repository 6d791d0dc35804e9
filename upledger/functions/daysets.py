"""Exact sets of day numbers as 64-day bitmaps.

Each day is one bit in its block's bigint. Grouping by block and combining with ``bit_or`` counts
distinct days in a plain hash aggregate: a month of one machine's intervals reduces to one or two
rows before the shuffle, and partial results from different runs can be merged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    lit,
    map_values,
    map_zip_with,
    shiftright,
)

from upledger.functions.numbers import as_column, sum_or_zero


def bit_mask(position: Column | str) -> Column:
    """Return a bigint with only the given bit (0 to 63) set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), as_column(position).cast("int")
    )


def day_block(day: Column | str) -> Column:
    """Return the index of the 64-day block containing a day."""
    return shiftright(day, 6)


def day_bit(day: Column | str) -> Column:
    """Return a day's bit mask within its block."""
    return bit_mask(as_column(day).bitwiseAND(63))


def count_days(bitmap: Column | str) -> Column:
    """Aggregate: count the days set in the bitmaps, which must belong to distinct blocks."""
    return sum_or_zero(bit_count(bitmap))


def calendar_union(left: Column, right: Column) -> Column:
    """Return the union of two calendars (maps from block to bitmap). Either may be null."""

    def merge_bitmaps(_: Column, a: Column, b: Column) -> Column:
        return coalesce(a.bitwiseOR(b), a, b)

    return coalesce(map_zip_with(left, right, merge_bitmaps), left, right)


def calendar_size(calendar: Column | str) -> Column:
    """Return the number of days in a calendar."""
    zero = lit(0).cast("bigint")
    return aggregate(
        map_values(calendar), zero, lambda acc, bitmap: acc + bit_count(bitmap)
    )
