"""Approximate aggregation and sampling queries over the feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from upledger.analytics import estimates
from upledger.sources.scratch import next_run_folder, write_table
from upledger.sources.tables import Tables

SAMPLE_SEED = 1


def approx_active_machines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active machines using only stored daily sketches."""
    sketches = estimates.daily_sketches(Tables(spark, data_dir).feed)
    stored_sketches = write_table(
        sketches, f"{next_run_folder(spark, work_dir)}/daily_sketches"
    )
    return estimates.estimate_active_machines(stored_sketches)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate up-interval duration quantiles per site and month for drift monitoring."""
    tables = Tables(spark, data_dir)
    return estimates.duration_quantiles(tables.feed, tables.machines)


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy hitters: machines with a disproportionate share of feed rows."""
    return estimates.find_heavy_hitters(Tables(spark, data_dir).feed)


APPROX_HEAVY_REPORTERS_SQL = """
SELECT date_trunc('month', timezone('UTC', received_at))::DATE AS month_start, machine_id,
       count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_rows
FROM machine_intervals WHERE machine_id IS NOT NULL
GROUP BY month_start, machine_id QUALIFY estimated_rows * 500 >= month_rows"""


def machine_sample(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return a seeded 10% sample of machines stratified by kind, and write their full histories."""
    tables = Tables(spark, data_dir)
    folder = next_run_folder(spark, work_dir)
    sampled_machines = estimates.sample_machines(
        tables.feed, tables.machines, SAMPLE_SEED
    )
    sample = write_table(sampled_machines, f"{folder}/machines")
    write_table(
        estimates.filter_feed_by_sample(sample, tables.feed),
        f"{folder}/machine_intervals",
    )
    return sample
