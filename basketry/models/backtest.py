"""Rolling-origin tests: each week's carts are scored by a model that knows only the weeks before.

Training labels are those known when the week began. A cart that was bought later still counts as not bought.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import event_weekday, timestamp_literal
from basketry.models.features import WITH_RFM, FeatureSpec
from basketry.models.learners import fit, save
from basketry.models.stacking import prepare, test_scores
from basketry.operators.evaluation import auc
from basketry.sources.sinks import write_table

WEEKS_AT_ONCE = 3


def week_of(day: str) -> Column:
    """The Monday of the week of a date."""
    return F.date_sub(day, event_weekday(day))


def as_known_on(features: DataFrame, week_start: dt.date) -> DataFrame:
    """The carts before ``week_start`` and those of its week, as ``split`` train and test.

    ``features`` has the week of each cart (``week_start``) and the time of its first purchase (``bought_at``). Training
    rows are labelled by purchases before ``week_start``, test rows keep their final label.
    """
    start = F.lit(week_start)
    known = F.coalesce(F.col("bought_at") < timestamp_literal(week_start.isoformat()), F.lit(False)).cast("int")
    return (features.where(F.col("week_start") <= start)
            .withColumn("split", F.when(F.col("week_start") < start, "train").otherwise("test"))
            .withColumn("is_purchased", F.when(F.col("split") == "train", known).otherwise(F.col("is_purchased"))))


def week_scores(rows: DataFrame, run_dir: str, learner: str, spec: FeatureSpec) -> DataFrame:
    """Scores of the test rows of ``rows`` by a model fitted on the training rows."""
    prep = prepare(rows.withColumn("fold", F.lit(0)), spec, run_dir)
    try:
        model = fit(learner, prep.train, spec, prep.max_bins)
        save(model, os.path.join(run_dir, "model"))
        return write_table(test_scores(model, prep, learner), "week_scores", os.path.join(run_dir, "scores"))
    finally:
        prep.train.unpersist()
        prep.test.unpersist()


def backtest(features: DataFrame, run_dir: str, learner: str = "gbm", spec: FeatureSpec = WITH_RFM) -> DataFrame:
    """Per week but the first: training and test rows, how many of each were bought, and the test AUC.

    The AUC is null where either part has one class only. Weeks are few, so their models are fitted from a small thread pool.
    """
    weeks = sorted(r[0] for r in features.select("week_start").distinct().collect())[1:]
    if not weeks:
        return features.limit(0).groupBy("week_start").agg(
            *[F.count("*").alias(c) for c in ("train_rows", "train_purchased", "test_rows", "test_purchased")], F.avg("price").alias("auc"))

    def counts(week: dt.date) -> DataFrame:
        rows = as_known_on(features, week)
        return rows.agg(F.lit(week).alias("week_start"), *[c for part in ("train", "test") for c in (
            F.count_if(F.col("split") == part).alias(f"{part}_rows"),
            F.count_if((F.col("split") == part) & (F.col("is_purchased") == 1)).alias(f"{part}_purchased"))])

    sizes = write_table(reduce(DataFrame.union, map(counts, weeks)), "backtest_sizes", os.path.join(run_dir, "sizes"))
    both = [r["week_start"] for r in sizes.where(
        "train_purchased between 1 and train_rows - 1 and test_purchased between 1 and test_rows - 1").collect()]

    def scored(week: dt.date) -> DataFrame:
        found = week_scores(as_known_on(features, week), os.path.join(run_dir, week.isoformat()), learner, spec)
        return found.withColumn("week_start", F.lit(week))

    if not both:
        return sizes.withColumn("auc", F.lit(None).cast("double"))
    with ThreadPoolExecutor(WEEKS_AT_ONCE) as pool:
        scores = reduce(DataFrame.unionByName, pool.map(scored, both))
    return sizes.join(auc(scores, ["week_start"], "is_purchased", "p1").select("week_start", "auc"), "week_start", "left")
