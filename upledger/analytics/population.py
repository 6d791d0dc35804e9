"""Fleet population metrics: uptime concentration, cohort retention, churn and survival."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    when,
)

from upledger.functions.clock import DAY, month_of, month_start, week_of, week_start
from upledger.functions.numbers import ceil_quotient, quotient
from upledger.operators import spans, timeline
from upledger.operators.feed import up_spans, with_inventory
from upledger.operators.ranking import (
    cumulative_window,
    value_block,
    with_running_total,
)


def uptime_concentration(feed: DataFrame) -> DataFrame:
    """Return the uptime contributed by each percentile of the fleet, highest uptime first.

    Machines with equal uptime are ranked as one group, which is then split across the
    percentiles that its ranks span.
    """
    ties = (
        timeline.uptime_coverage(feed)
        .groupBy("machine_id")
        .agg(F.sum(spans.length()).alias("seconds"))
        .groupBy("seconds")
        .agg(count("*").alias("tied"))
    )
    ranked = with_running_total(
        ties, [], -value_block("seconds"), [desc("seconds")], "tied"
    )
    rank_offset = col("running_total") - col("tied")

    def rank_to_percentile(rank: Column) -> Column:
        return ceil_quotient(rank * 100, "total").cast("int")

    def get_max_rank(percentile: Column) -> Column:
        return quotient(percentile * col("total"), 100)

    percentiles = sequence(
        rank_to_percentile(rank_offset + 1), rank_to_percentile(col("running_total"))
    )
    upper = least("running_total", get_max_rank(col("top_percent")))
    lower = greatest(rank_offset, get_max_rank(col("top_percent") - 1))
    per_percentile = (
        ranked.withColumn("top_percent", explode(percentiles))
        .withColumn("machines", upper - lower)
        .filter(col("machines") > 0)
        .groupBy("top_percent")
        .agg(
            F.sum("machines").alias("machines"),
            F.sum(col("machines") * col("seconds")).alias("up_seconds"),
            F.min("seconds").alias("least_seconds"),
        )
    )
    global_window = Window.partitionBy(
        lit(0)
    )  # At most 100 rows, so one partition is safe.
    cumulative_uptime = F.sum("up_seconds").over(
        cumulative_window(global_window.orderBy("top_percent"))
    )
    share = cumulative_uptime / F.sum("up_seconds").over(global_window)
    return per_percentile.withColumn("cumulative_share", share)


def cohort_retention(feed: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of machines grouped by their first active month."""
    first_month = F.min("period").over(Window.partitionBy("machine_id"))
    counts = (
        _active_periods(feed, month_of)
        .withColumn("first_month", first_month)
        .groupBy(
            month_start("first_month").alias("cohort"),
            (col("period") - col("first_month")).alias("months_later"),
        )
        .agg(count("*").alias("active_machines"))
    )
    cohort_size = F.max("active_machines").over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", col("active_machines") / col("cohort_size")
    )


def weekly_churn(feed: DataFrame) -> DataFrame:
    """Count the machines that joined, stayed, returned or lapsed in each week, starting Monday.

    A machine lapses in the first week without uptime after an active one.
    """
    week = col("period")
    by_week = Window.partitionBy("machine_id").orderBy("period")
    active_weeks = _active_periods(feed, week_of).withColumns(
        {"previous": lag(week).over(by_week), "following": lead(week).over(by_week)}
    )
    active_status = (
        when(col("previous").isNull(), "joined")
        .when(col("previous") == week - 1, "stayed")
        .otherwise("returned")
    )
    churn_status = when(~col("following").eqNullSafe(week + 1), "lapsed")
    transitions = array(
        struct(week.alias("week"), active_status.alias("move")),
        struct((week + 1).alias("week"), churn_status.alias("move")),
    )
    return (
        active_weeks.select(inline(transitions))
        .filter(col("move").isNotNull())
        .groupBy(week_start("week").alias("week_start"))
        .agg(
            count_if(col("move") != "lapsed").alias("active"),
            *(
                count_if(col("move") == status).alias(status)
                for status in ("joined", "stayed", "returned", "lapsed")
            ),
        )
    )


def survival_curves(feed: DataFrame, machines: DataFrame, cutoff_s: int) -> DataFrame:
    """Compute Kaplan-Meier curves of lifetime in the fleet, in days, for each machine kind.

    A machine has departed if its last uptime ends before ``cutoff_s`` (epoch seconds). Otherwise
    it may still be present and its lifetime is right-censored.
    """
    lifetimes = (
        up_spans(feed)
        .groupBy("machine_id")
        .agg(F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"))
    )
    has_departed = col("end_s") < cutoff_s
    event_counts = (
        with_inventory(lifetimes, machines, "kind")
        .groupBy("kind", ceil_quotient(spans.length(), DAY).alias("lifetime_days"))
        .agg(
            count_if(has_departed).alias("departed"),
            count_if(~has_departed).alias("censored"),
        )
    )
    by_kind = Window.partitionBy("kind")
    cumulative_by_lifetime = cumulative_window(by_kind.orderBy("lifetime_days"))
    exit_count = col("departed") + col("censored")
    at_risk = (
        F.sum(exit_count).over(by_kind)
        - F.sum(exit_count).over(cumulative_by_lifetime)
        + exit_count
    )
    survival = product(1 - col("departed") / col("at_risk")).over(
        cumulative_by_lifetime
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "kind",
        "lifetime_days",
        "at_risk",
        "departed",
        "censored",
        survival.alias("survival"),
    )


def _active_periods(
    feed: DataFrame, period_of: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per machine and ``period`` index in which it has any uptime."""
    periods = sequence(period_of(col("start_s")), period_of(col("end_s") - 1))
    return (
        up_spans(feed).select("machine_id", explode(periods).alias("period")).distinct()
    )
