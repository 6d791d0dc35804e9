"""Fleet-level qualification, retention and churn queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from upledger.analytics import population, qualification
from upledger.plans.sql_terms import (
    UPTIME_METRICS_CTES,
    MACHINE_DAYS_CTES,
    SESSIONS_CTES,
    SPANS_CTES,
)
from upledger.sources.tables import Tables

# Machines last up before 2024-06-01 (30 days before the trace ends) are considered churned.
LEFT_BEFORE = 1_717_200_000


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the machines that qualify for the availability report under 48 threshold pairs."""
    return qualification.threshold_sweep(Tables(spark, data_dir).feed)


THRESHOLD_SWEEP_SQL = f"""WITH {UPTIME_METRICS_CTES},
pairs AS (
    SELECT min_days, unnest([0, 1800, 3600, 7200, 14400, 28800]) AS min_avg_seconds
    FROM (SELECT unnest([1, 30, 90, 180, 270, 300, 330, 365]) AS min_days)
)
SELECT min_days, min_avg_seconds, count(machine_id) AS qualified,
       (SELECT count(*) FROM figures) - count(machine_id) AS out_of_range,
       coalesce(sum(total_seconds), 0)::BIGINT AS qualified_seconds
FROM pairs LEFT JOIN figures
  ON active_days >= min_days AND total_seconds / active_days >= min_avg_seconds
GROUP BY min_days, min_avg_seconds"""


def qualification_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day each machine first qualified for the report and whether it still qualifies."""
    return qualification.qualification_history(Tables(spark, data_dir).feed)


QUALIFICATION_DAY_SQL = f"""WITH {UPTIME_METRICS_CTES},
judged AS (
    SELECT machine_id, day_no, sum(sum(seconds)) OVER by_day AS total,
           count(*) OVER by_day AS n, n >= 300 AND total / n >= 3600 AS passes
    FROM counted GROUP BY machine_id, day_no
    WINDOW by_day AS (PARTITION BY machine_id ORDER BY day_no)
)
SELECT machine_id, min(day_no) AS first_day, min(day_no) FILTER (passes) AS qualified_day,
       (arg_min(total, day_no) FILTER (passes))::BIGINT AS seconds_then,
       count(*) FILTER (passed AND NOT passes) AS lapses,
       arg_max(passes, day_no) AS still_qualified
FROM (SELECT *, lag(passes) OVER (PARTITION BY machine_id ORDER BY day_no) AS passed FROM judged)
GROUP BY machine_id HAVING bool_or(passes)"""


def rolling_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the availability report over a one-year window that slides every 30 days."""
    return qualification.rolling_report(Tables(spark, data_dir).feed)


ROLLING_YEAR_REPORT_SQL = f"""WITH {UPTIME_METRICS_CTES}
SELECT window_end_day, machine_id, count(DISTINCT day_no) AS active_days,
       sum(seconds)::BIGINT AS total_seconds, total_seconds / active_days / 3600 AS avg_hours
FROM (SELECT *, unnest(generate_series(day_no, day_no + 364)) AS window_end_day FROM counted)
WHERE window_end_day % 30 = 0
GROUP BY window_end_day, machine_id
HAVING active_days >= 300 AND total_seconds / active_days >= 3600"""


def covered_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report availability counting every day with uptime, so always-on machines are included."""
    return qualification.covered_day_report(Tables(spark, data_dir).feed)


COVERED_DAY_REPORT_SQL = f"""WITH {MACHINE_DAYS_CTES}
SELECT machine_id, covered_days,
       (SELECT count(DISTINCT s // 86400) FROM up WHERE machine_id = m.machine_id) AS start_days,
       up_seconds, up_seconds / covered_days / 3600 AS avg_hours
FROM (SELECT machine_id, count(*) AS covered_days, sum(up_seconds)::BIGINT AS up_seconds
      FROM machine_days GROUP BY machine_id) m
WHERE covered_days >= 300 AND up_seconds / covered_days >= 3600"""


def top_machines_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten qualified machines by uptime for each site."""
    tables = Tables(spark, data_dir)
    return qualification.top_machines_per_site(tables.feed, tables.machines)


TOP_MACHINES_PER_SITE_SQL = f"""WITH {UPTIME_METRICS_CTES}
SELECT machine_id, site_id,
       (row_number() OVER best_first)::INT AS place,
       machine_name, total_seconds, active_days
FROM figures LEFT JOIN machines USING (machine_id) WHERE qualified
WINDOW best_first AS (
    PARTITION BY site_id ORDER BY total_seconds DESC, active_days DESC, machine_id)
QUALIFY place <= 10"""


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up uptime and qualified machine counts by area, site and kind, with subtotals."""
    tables = Tables(spark, data_dir)
    return qualification.fleet_rollup(tables.feed, tables.machines, tables.sites)


FLEET_ROLLUP_SQL = f"""WITH {UPTIME_METRICS_CTES}
SELECT (3 - grouping(area) - grouping(site_id) - grouping(kind))::INT AS depth, area, site_id, kind,
       count(*) AS machines, count(*) FILTER (qualified) AS qualified,
       sum(total_seconds)::BIGINT AS total_seconds, sum(active_days)::BIGINT AS machine_days
FROM figures LEFT JOIN machines USING (machine_id) LEFT JOIN sites USING (site_id)
GROUP BY ROLLUP (area, site_id, kind) HAVING count(*) > 0"""


def active_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each machine's active-day streaks to distinguish steady from sporadic use."""
    return qualification.active_day_streaks(Tables(spark, data_dir).feed)


ACTIVE_DAY_STREAKS_SQL = f"""WITH {UPTIME_METRICS_CTES},
streaks AS (
    SELECT machine_id, min(day_no) AS from_day, count(*) AS n,
           min(day_no) - lag(max(day_no)) OVER (PARTITION BY machine_id ORDER BY streak) - 1 AS idle
    FROM (SELECT *, day_no - row_number() OVER (PARTITION BY machine_id ORDER BY day_no) AS streak
          FROM (SELECT DISTINCT machine_id, day_no FROM counted))
    GROUP BY machine_id, streak
)
SELECT machine_id, sum(n)::BIGINT AS active_days, count(*) AS streaks, max(n) AS longest_streak,
       first(from_day ORDER BY n DESC, from_day) AS longest_from,
       coalesce(max(idle), 0) AS longest_break
FROM streaks GROUP BY machine_id"""


def uptime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of fleet uptime contributed by the top N percent of machines."""
    return population.uptime_concentration(Tables(spark, data_dir).feed)


UPTIME_CONCENTRATION_SQL = f"""WITH {SESSIONS_CTES},
ranked AS (
    SELECT sum(e - s) AS seconds, count(*) OVER () AS n,
           row_number() OVER (ORDER BY sum(e - s) DESC, machine_id) AS place
    FROM sessions GROUP BY machine_id
)
SELECT top_percent, count(*) AS machines, sum(seconds)::BIGINT AS up_seconds,
       min(seconds)::BIGINT AS least_seconds,
       sum(sum(seconds)) OVER (ORDER BY top_percent) / sum(sum(seconds)) OVER () AS cumulative_share
FROM (SELECT *, ((100 * place + n - 1) // n)::INT AS top_percent FROM ranked)
GROUP BY top_percent"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-by-month retention for each monthly cohort of new machines."""
    return population.cohort_retention(Tables(spark, data_dir).feed)


COHORT_RETENTION_SQL = f"""WITH {MACHINE_DAYS_CTES},
active AS (
    SELECT *, min(month) OVER (PARTITION BY machine_id) AS cohort
    FROM (SELECT DISTINCT machine_id,
                 date_trunc('month', DATE '1970-01-01' + day_no::INT)::DATE AS month
          FROM machine_days)
),
sizes AS (SELECT cohort, count(DISTINCT machine_id) AS cohort_size FROM active GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later, count(*) AS active_machines,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size"""


def weekly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, reactivated and churned machines per week."""
    return population.weekly_churn(Tables(spark, data_dir).feed)


WEEKLY_CHURN_SQL = f"""WITH {MACHINE_DAYS_CTES},
weeks AS (
    SELECT *, min(monday) OVER (PARTITION BY machine_id) AS first_monday
    FROM (SELECT DISTINCT machine_id,
                 date_trunc('week', DATE '1970-01-01' + day_no::INT)::DATE AS monday
          FROM machine_days)
)
SELECT coalesce(this.monday, prior.monday + 7) AS week_start, count(this.monday) AS active,
       count(*) FILTER (this.monday = this.first_monday) AS joined,
       count(*) FILTER (this.monday > prior.monday) AS stayed,
       count(*) FILTER (this.monday > this.first_monday AND prior.monday IS NULL) AS returned,
       count(*) FILTER (this.monday IS NULL) AS lapsed
FROM weeks this FULL JOIN weeks prior
  ON this.machine_id = prior.machine_id AND this.monday = prior.monday + 7
GROUP BY 1"""


def machine_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves by kind, censoring machines still in the fleet."""
    tables = Tables(spark, data_dir)
    return population.survival_curves(tables.feed, tables.machines, LEFT_BEFORE)


MACHINE_SURVIVAL_SQL = f"""WITH {SPANS_CTES},
lives AS (
    SELECT kind, ceil((max(e) - min(s)) / 86400)::BIGINT AS lifetime_days,
           max(e) < 1717200000 AS gone
    FROM up LEFT JOIN machines USING (machine_id) GROUP BY machine_id, kind
)
SELECT *,
       product(1 - departed / at_risk) OVER (PARTITION BY kind ORDER BY lifetime_days) AS survival
FROM (SELECT kind, lifetime_days,
             sum(count(*)) OVER (PARTITION BY kind ORDER BY lifetime_days DESC)::BIGINT AS at_risk,
             count(*) FILTER (gone) AS departed, count(*) FILTER (NOT gone) AS censored
      FROM lives GROUP BY kind, lifetime_days)"""
