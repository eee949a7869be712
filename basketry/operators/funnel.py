"""How far shoppers get with a product in a session: view, then cart, then purchase, in this order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import exact_quantiles
from basketry.sources.sinks import write_table

STEPS = ["view", "cart", "purchase"]
PATH = ["user_id", "user_session", "product_id"]


def step_times(events: DataFrame) -> DataFrame:
    """``PATH`` and ``at1`` to ``at3``: each path's first view, the first cart event after it and the first purchase after that.

    Moments are structs of time and event id. A step is looked for only among paths that reached the one before, so views
    are reduced to one a path before they meet the few carts and purchases.
    """
    rows = events.where(F.col("user_session").isNotNull()).select(*PATH, "event_type", F.struct("event_time", "event_id").alias("at"))
    paths = rows.where(F.col("event_type") == STEPS[0]).groupBy(*PATH).agg(F.min("at").alias("at1"))
    for k, kind in enumerate(STEPS[1:], 2):
        before = f"at{k - 1}"
        later = (rows.where(F.col("event_type") == kind).join(paths.select(*PATH, before), PATH)
                 .where(F.col("at") > F.col(before)).groupBy(*PATH).agg(F.min("at").alias(f"at{k}")))
        paths = paths.join(later, PATH, "left")
    return paths


def ordered_funnel(events: DataFrame) -> DataFrame:
    """A row per step: the users and paths that reach it, and the median seconds since the step before.

    ``events`` has one row per event id.
    """
    paths = step_times(events)
    moments = [F.struct(F.lit(k).alias("step"), F.col(f"at{k}.event_time").alias("time"),
                        (F.col(f"at{k - 1}.event_time") if k > 1 else F.lit(None).cast("timestamp_ntz")).alias("before")) for k in (1, 2, 3)]
    reached = paths.select("user_id", F.explode(F.array(*moments)).alias("x")).select("user_id", "x.*").where("time is not null")
    seconds = (F.col("time") - F.col("before")).cast("interval second").cast("decimal(18,6)").cast("double")
    reached = write_table(reached.select("step", "user_id", seconds.alias("seconds")), "funnel_steps")
    sizes = reached.groupBy("step").agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("paths"))
    medians = exact_quantiles(reached, "step", "seconds", [0.5]).select("step", F.col("quantile").alias("median_seconds"))
    steps = events.sparkSession.createDataFrame(list(enumerate(STEPS, 1)), "step int, event_type string")
    return steps.join(sizes, "step", "left").join(medians, "step", "left").select(
        "step", "event_type", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("paths", F.lit(0)).cast("long").alias("paths"), "median_seconds")
