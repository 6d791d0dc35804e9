"""Score recently active machines by their probability of leaving the fleet within two weeks.

A machine is labelled as departed if it is absent for three fortnights after a one-fortnight grace
period. Every earlier fortnight whose label was known by the cutoff is used as a training example.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, log2, rint

from upledger.functions.clock import DAY
from upledger.functions.numbers import floor_quotient
from upledger.models import linear
from upledger.operators import timeline
from upledger.operators.feed import with_inventory

FORTNIGHT_DAYS = 14
# Label window, in fortnights after the example's own. Any uptime in it means the machine stayed.
OUTCOME_FROM, OUTCOME_TO = 2, 4
FEATURES = linear.Features(
    numbers=("idle_days", "present_days", "earlier_weeks", "log_age", "up_at_close"),
    categories=("kind", "kind_idle"),
)


def build_fortnight_features(
    feed: DataFrame, machines: DataFrame, cutoff_day: int
) -> DataFrame:
    """Build one row per machine and active ``fortnight``; fortnight -1 ends at the cutoff.

    To avoid leakage, features use no data from after the row's own fortnight.
    """
    fortnight = floor_quotient(col("day_no") - cutoff_day, FORTNIGHT_DAYS)
    window = Window.partitionBy("machine_id").orderBy("fortnight")
    end_day = cutoff_day + (col("fortnight") + 1) * FORTNIGHT_DAYS
    idle_days = end_day - 1 - col("last_day")
    prior_days = coalesce(
        F.sum("present_days").over(window.rangeBetween(-2, -1)), lit(0)
    )
    age_days = end_day - F.min("first_day").over(window)
    examples = (
        timeline.machine_days(feed)
        .groupBy("machine_id", fortnight.alias("fortnight"))
        .agg(
            count("*").alias("present_days"),
            F.min("day_no").alias("first_day"),
            F.max("day_no").alias("last_day"),
            F.max("last_end").alias("last_end"),
        )
        .withColumns(
            {
                "departed": count("*").over(
                    window.rangeBetween(OUTCOME_FROM, OUTCOME_TO)
                )
                == 0,
                "idle_days": idle_days,
                "earlier_weeks": rint(prior_days / 7),
                "log_age": rint(log2(age_days)),
                "up_at_close": (col("last_end") == end_day * DAY).cast("int"),
            }
        )
    )
    kind_idle = linear.category("kind", ceil(log2(1 + col("idle_days"))))
    return with_inventory(examples, machines, "kind").withColumn("kind_idle", kind_idle)


def train(history: DataFrame) -> PipelineModel:
    """Fit on the fortnights whose label window lies entirely before the cutoff."""
    train_df = history.filter(col("fortnight") + OUTCOME_TO < 0)
    return linear.fit_chance(train_df, FEATURES, col("departed"))


def score(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Return ``risk`` and ``departed`` for machines active in the fortnight before the cutoff."""
    scored = linear.predict_chance(
        model, history.filter(col("fortnight") == -1), "risk"
    )
    return scored.select("machine_id", "last_day", "departed", "risk")
