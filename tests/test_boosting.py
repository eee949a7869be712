"""Boosted trees that are fitted for several folds in one pass per tree level."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.models import boosting
from basketry.models.features import FeatureSpec, fit_indexers
from basketry.operators.evaluation import auc

SPEC = FeatureSpec(("brand",), ("price",))


@pytest.fixture(scope="module")
def carts(spark):
    """Made-up carts: some brands sell, and the others only at middle prices. Some brands and prices are missing."""
    rows = spark.range(4000).select(
        F.col("id").alias("event_id"), F.when(F.col("id") % 11 > 0, F.concat(F.lit("b"), F.col("id") % 11)).alias("brand"),
        F.when(F.col("id") % 97 > 0, F.pmod(F.xxhash64("id"), F.lit(1000)) / 10).alias("price"), (F.col("id") % 5).cast("int").alias("fold"))
    bought = F.coalesce((F.col("id") % 11).isin(2, 5, 9) | F.col("price").between(30, 60), F.lit(False))
    rows = rows.withColumn("id", F.col("event_id")).withColumn("is_purchased", bought.cast("int")).withColumn("label", bought.cast("double")).drop("id")
    return fit_indexers(rows, SPEC).transform(rows).persist()


def test_best_split_is_found_among_all_cuts():
    rng = np.random.default_rng(5)
    sizes, n = [6, 9], 300
    bins = np.stack([rng.integers(0, 6, n), 6 + rng.integers(0, 9, n)], axis=1)
    hits = rng.integers(-50, 50, n).astype(float)
    order = np.r_[rng.permutation(6), 6 + np.arange(9)]
    place = np.empty(15, int)
    place[order] = [*range(6), *range(9)]
    total = np.stack([np.bincount(bins.ravel(), minlength=15), np.bincount(bins.ravel(), np.repeat(hits, 2), 15)])
    _, (predictor, cut, means) = boosting.best_split(total, order, sizes)

    def error(j, c):
        left = place[bins[:, j]] <= c
        return sum(((hits[x] - hits[x].mean()) ** 2).sum() if x.sum() >= 10 else np.inf for x in (left, ~left))

    assert error(predictor, cut) == pytest.approx(min(error(j, c) for j in range(2) for c in range(sizes[j])))
    left = place[bins[:, predictor]] <= cut
    assert means == pytest.approx((hits[left].mean() * boosting.UNIT, hits[~left].mean() * boosting.UNIT))


def test_models_of_all_folds_grow_in_the_same_passes(spark, carts, monkeypatch):
    monkeypatch.setattr(boosting, "TREES", 12)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("folds", "boosted trees")
    models = boosting.fit_boosting(carts, SPEC, 32, [0, 1, None])
    jobs = len(tracker.getJobIdsForGroup("folds"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= boosting.TREES * boosting.DEPTH + 20
    # A fold's model equals one that never saw the fold.
    alone = boosting.fit_boosting(carts.where("fold != 1"), SPEC, 32, [None])[0]
    own = models[1].scores(carts, "is_purchased")
    assert auc(own.where("event_id % 5 = 1").withColumn("g", F.lit(1)), ["g"], "is_purchased", "p1").first().auc > 0.98
    far = own.join(alone.scores(carts, "is_purchased").withColumnRenamed("p1", "p"), "event_id").agg(F.avg(F.abs(F.col("p") - F.col("p1")))).first()[0]
    assert far < 0.02
    assert models[2].scores(carts, "is_purchased").where("p1 > 0 and p1 < 1").count() == 4000


def test_rows_of_one_class_or_none(carts, monkeypatch):
    monkeypatch.setattr(boosting, "TREES", 3)
    for rows in (carts.where("label = 1"), carts.limit(0)):
        model = boosting.fit_boosting(rows, SPEC, 32, [None])[0]
        low, high = model.scores(carts, "is_purchased").agg(F.min("p1"), F.max("p1")).first()
        assert 0.5 <= low == high
