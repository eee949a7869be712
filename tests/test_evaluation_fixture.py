"""Evaluation operators on ten hand-scored rows with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basketry.operators import evaluation as ev

SCORES = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.1, 0.05, 0.02]
LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
G = ["model"]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", i, y, s, int(s >= 0.5)) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    # A second model with one class only: its AUC is undefined.
    rows += [("only_neg", 100 + i, 0, s, 0) for i, s in enumerate([0.2, 0.3])]
    return spark.createDataFrame(rows, "model string, row_id long, label int, score double, prediction int")


def test_auc_and_binned_auc(scored):
    got = {r.model: r for r in ev.auc(scored, G).collect()}
    assert math.isclose(got["m"].auc, 20.5 / 24)
    assert got["only_neg"].auc is None and got["only_neg"].negatives == 2
    binned = {r.model: r.auc for r in ev.binned_auc(scored, G).collect()}
    assert abs(binned["m"] - 20.5 / 24) <= 0.005


def test_roc_has_origin_and_tied_point(scored):
    pts = ev.roc_curve(scored.where("model = 'm'"), G).collect()
    assert len(pts) == 9 + 1
    at = {r.threshold: (r.tpr, r.fpr) for r in pts}
    assert at[None] == (0.0, 0.0)
    assert at[0.6] == (0.75, 2 / 6)


def test_max_f1(scored):
    r = ev.max_f1_threshold(scored.where("model = 'm'"), G).collect()[0]
    assert r.threshold == 0.4 and math.isclose(r.f1, 0.8)


def test_confusion_statistics(scored):
    counts = ev.confusion_counts(scored.where("model = 'm'"), G)
    rep = ev.confusion_report(counts, G).collect()[0]
    assert (rep.a, rep.b, rep.c, rep.d) == (4, 1, 2, 3)
    assert math.isclose(rep.accuracy, 0.7) and math.isclose(rep.kappa, 0.4)
    assert math.isclose(rep.sensitivity, 4 / 6) and math.isclose(rep.specificity, 3 / 4)
    assert math.isclose(rep.nir, 0.6)
    assert abs(rep.p_acc_gt_nir - 0.382281) < 1e-6
    assert abs(rep.acc_lower - 0.3475471) < 1e-6 and abs(rep.acc_upper - 0.9332605) < 1e-6
    # McNemar with continuity correction: (|1 - 2| - 1)^2 / 3 = 0 -> p = 1.
    assert math.isclose(rep.mcnemar_p, 1.0)
    only = ev.confusion_report(ev.confusion_counts(scored.where("model = 'only_neg'"), G), G).collect()[0]
    assert only.mcnemar_p is None and only.specificity is None
    m = ev.classification_metrics(counts, G).collect()[0]
    assert math.isclose(m.accuracy, 0.7) and math.isclose(m.precision, 0.6)
    assert math.isclose(m.recall, 0.75) and abs(m.f_half_weighted - 0.711538) < 1e-6


def test_cells_include_empty(scored):
    cells = ev.confusion_cells(scored, G)
    only = {(r.prediction, r.reference): r.freq for r in cells.where("model = 'only_neg'").collect()}
    assert only == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}
    shares = ev.confusion_shares(cells, G).where("model = 'only_neg' AND reference = 1").collect()
    assert all(r.prop is None for r in shares)
    norm = ev.confusion_normalized(cells, G).groupBy("model").agg(F.sum("share").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in norm)
