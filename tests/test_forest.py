"""The random forest's trees: splits against a plain search, and depth below the part that MLlib grows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.models import forest, learners
from basketry.models.features import FeatureSpec
from basketry.operators.evaluation import auc

SPEC = FeatureSpec(("brand",), ("price",))


@pytest.fixture(scope="module")
def carts(spark):
    """Made-up carts whose label alternates along the price, so that only deep trees can tell the classes apart."""
    return spark.range(3000).select(
        F.col("id").alias("event_id"), F.concat(F.lit("b"), F.col("id") % 5).alias("brand"), (F.col("id") / 10).alias("price"),
        (F.floor(F.col("id") / 200) % 2).cast("double").alias("label"), (F.floor(F.col("id") / 200) % 2).cast("int").alias("is_purchased")).persist()


def test_first_split_is_the_best_one():
    rng = np.random.default_rng(3)
    x, label, weight = rng.integers(0, 9, (60, 2)).astype(float), rng.integers(0, 2, 60), rng.integers(1, 4, 60)

    def impurity(inside):
        p = np.average(label[inside], weights=weight[inside])
        return weight[inside].sum() * 2 * p * (1 - p)

    best = min(impurity(x[:, j] <= v) + impurity(x[:, j] > v) for j in range(2) for v in np.unique(x[:, j])[:-1])
    predictor, threshold, child, share = forest.grow(x, label, weight, 1, 2, rng)
    left = x[:, predictor[0]] <= threshold[0]
    assert impurity(left) + impurity(~left) == pytest.approx(best)
    assert child.tolist() == [1, -1, -1]
    assert share.tolist() == pytest.approx([np.average(label[r], weights=weight[r]) for r in (left | True, left, ~left)])


@pytest.mark.parametrize("group", [100_000, 400])
def test_deep_trees_are_grown_from_rows(carts, tmp_path, monkeypatch, group):
    monkeypatch.setattr(forest, "ROWS_PER_GROUP", group)
    model = learners.fit("random_forest", carts, SPEC, 32)
    # Counting splits takes no more memory per task than usual.
    assert model.top.stages[-1].getOrDefault("maxMemoryInMB") <= 256
    found = learners.scores(model, carts, "is_purchased")
    assert found.count() == 3000 and found.where("p1 between 0 and 1").count() == 3000
    assert auc(found.withColumn("g", F.lit(1)), ["g"], "is_purchased", "p1").first().auc > 0.99
    learners.save(model, str(tmp_path / "forest"))
    again = forest.ForestModel.load(carts.sparkSession, str(tmp_path / "forest"))
    assert again.scores(carts, "is_purchased").exceptAll(found).count() == 0


def test_rows_are_scored_in_blocks_by_the_mean_vote_of_all_trees(carts, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 70)
    monkeypatch.setattr(forest, "ROWS_PER_GROUP", 400)
    model = learners.fit("random_forest", carts, SPEC, 32)
    # One id is missing, and another stands for two carts.
    odd = carts.where("event_id < 500").withColumn("event_id", F.when(F.col("event_id") > 0, F.greatest("event_id", F.lit(2))))
    scored = model.scores(odd, "is_purchased")
    # Rows aren't repeated for each tree.
    assert "Generate" not in scored._jdf.queryExecution().toString()
    trees = {(t.tree, t.leaf): [np.array(x) for x in (t.predictor, t.threshold, t.child, t.share)] for t in model.trees.collect()}
    votes: dict = {}
    for r in model.top.transform(odd).collect():
        x = np.array([[r[c] for c in model.predictors]])
        found = [forest.shares(x, *trees[t, int(leaf)])[0] for t, leaf in enumerate(r.leaf) if (t, int(leaf)) in trees]
        votes.setdefault((r.event_id, r.is_purchased), []).extend(found)
    got = {(r.event_id, r.is_purchased): r.p1 for r in scored.collect()}
    assert len(got) == scored.count() == 499
    assert got == pytest.approx({k: np.mean(v) for k, v in votes.items()})
