"""Running totals, running maxima, ranks and exact quantiles for groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, shiftright, struct, when

from upledger.functions.numbers import as_column

VALUE_BLOCK_BITS = 16


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to run from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def value_block(value: Column | str) -> Column:
    """Return a block ID for ``with_running_total``, with at most 65,536 distinct integers each.

    Realistic timestamps and durations span fewer than 46,000 such blocks.
    """
    return shiftright(value, VALUE_BLOCK_BITS)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    weight: Column | str | int = 1,
) -> DataFrame:
    """Add the cumulative sum (``running_total``) and overall ``total`` of ``weight`` per group.

    Rows are ordered by ``block`` and then by ``order_by``; with the default weight, the running
    total is the row number. Each block is sorted independently and only the block subtotals are
    combined in a single task, so groups can be arbitrarily skewed. Null keys form their own group.
    """
    weight = as_column(weight)
    bucketed = df.withColumn("_cell", struct(*keys, block.alias("_block")))
    group_window = Window.partitionBy(*([f"_cell.{key}" for key in keys] or [lit(0)]))
    cumulative_weight = F.sum("_weight").over(
        cumulative_window(group_window.orderBy("_cell._block"))
    )
    offsets = (
        bucketed.groupBy("_cell")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_cell",
            (cumulative_weight - col("_weight")).alias("_before"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    within_block_total = F.sum(weight).over(
        cumulative_window(Window.partitionBy("_cell").orderBy(*order_by))
    )
    return (
        bucketed.withColumn("running_total", within_block_total)
        .join(offsets, "_cell")
        .withColumn("running_total", col("running_total") + col("_before"))
        .drop("_cell", "_before")
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    value: Column | str,
) -> DataFrame:
    """Add ``earlier_max``, the maximum ``value`` of the group's preceding rows, or null if none.

    Rows are ordered and partitioned as in ``with_running_total``. Null values are ignored.
    """

    def with_preceding_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    bucketed = df.withColumn("_cell", struct(*keys, block.alias("_block")))
    group_window = Window.partitionBy(*([f"_cell.{key}" for key in keys] or [lit(0)]))
    preceding_block_maxima = (
        bucketed.groupBy("_cell")
        .agg(F.max(value).alias("_most"))
        .select(
            "_cell",
            F.max("_most")
            .over(with_preceding_frame(group_window.orderBy("_cell._block")))
            .alias("_most"),
        )
    )
    within_block_max = F.max(value).over(
        with_preceding_frame(Window.partitionBy("_cell").orderBy(*order_by))
    )
    return (
        bucketed.withColumn("earlier_max", within_block_max)
        .join(preceding_block_maxima, "_cell")
        .withColumn("earlier_max", greatest("earlier_max", "_most"))
        .drop("_cell", "_most")
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the named ``percentiles`` of an integer column and the row count ``total`` per group.

    Uses the nearest-rank method without interpolation: percentile P is the value at position
    ``ceil(P * total / 100)`` in ascending order. Values are reduced to a histogram before sorting.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    ranked = with_running_total(
        histogram, keys, value_block(value_col), [value_col], "copies"
    )

    def quantile(percentile: int) -> Column:
        return F.min(
            when(
                col("running_total") * 100 >= col("total") * percentile, col(value_col)
            )
        )

    return ranked.groupBy(*keys).agg(
        F.max("total").alias("total"),
        *(quantile(percentile).alias(name) for name, percentile in percentiles.items()),
    )
