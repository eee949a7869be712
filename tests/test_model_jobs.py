"""The model jobs' results fit one another: metrics with confusion cells, classes with thresholds, gains with AUCs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from basketry.plans import customers, modeling


def test_boosted_metrics_follow_from_the_confusion_cells(spark, small_dir):
    cells = {(r.actual, r.predicted): r for r in modeling.boosted_confusion_matrix(spark, small_dir).collect()}
    report = modeling.boosted_cart_classifier(spark, small_dir).first()
    assert sorted(cells) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    n = {k: r.carts for k, r in cells.items()}
    assert sum(n.values()) == report.test_rows
    assert sum(r.share for r in cells.values()) == pytest.approx(1)
    assert report.accuracy == pytest.approx((n[0, 0] + n[1, 1]) / report.test_rows)
    assert report.precision == pytest.approx(n[1, 1] / max(n[0, 1] + n[1, 1], 1))
    assert report.recall == pytest.approx(n[1, 1] / max(n[1, 0] + n[1, 1], 1))


def test_boosted_importances_and_predictions(spark, small_dir):
    importances = [r.importance for r in modeling.boosted_feature_importance(spark, small_dir).orderBy("rank").collect()]
    assert sum(importances) == pytest.approx(1) and importances == sorted(importances, reverse=True)
    scored = modeling.predict_cart_purchases(spark, small_dir)
    assert scored.where((F.col("p1") >= 0.5).cast("int") != F.col("predict")).count() == 0


def test_split_gains_add_up_to_the_importances(spark, small_dir):
    gains = {r.predictor: r for r in modeling.boosted_split_gains(spark, small_dir).collect()}
    total = sum(r.total_gain for r in gains.values())
    for r in modeling.boosted_feature_importance(spark, small_dir, k=100).collect():
        assert r.importance == pytest.approx(gains[r.feature].total_gain / total if r.feature in gains else 0, abs=1e-9)


def test_calibration_keeps_the_order_of_test_scores(spark, small_dir):
    for model in ("gbm", "logistic"):
        rows = modeling.calibrated_cart_scores(spark, small_dir).where(F.col("model") == model).orderBy("p1").collect()
        fitted = [r.p_calibrated for r in rows]
        assert fitted == sorted(fitted) and 0 <= fitted[0] and fitted[-1] <= 1
    table = modeling.purchase_score_reliability(spark, small_dir).groupBy("model", "scores").agg(F.sum("rows")).collect()
    assert len(table) == 6 and len({r[2] for r in table}) == 1


def test_report_covers_both_variants_on_the_same_test_rows(spark, small_dir):
    report = modeling.purchase_model_report(spark, small_dir).collect()
    assert len({(r.variant, r.model) for r in report}) == len(report) == 8
    assert len({r.a + r.b + r.c + r.d for r in report}) == len({r.a + r.c for r in report}) == 1
    gains = {(r.variant, r.model): r for r in modeling.rfm_ablation(spark, small_dir).collect()}
    auc = {(r.variant, r.model): r.auc for r in report}
    for (variant, model), row in gains.items():
        assert row.auc == pytest.approx(auc[variant, model])
        assert row.auc_gain == pytest.approx(auc["with_rfm", model] - auc["without_rfm", model])


def test_single_models_split_scores_at_one_threshold(spark, small_dir):
    scored = modeling.logistic_cart_model(spark, small_dir)
    low, high = scored.agg(F.max(F.when(F.col("predict") == 0, F.col("p1"))), F.min(F.when(F.col("predict") == 1, F.col("p1")))).first()
    assert low is None or high is None or low < high


def test_fold_aucs_are_ordered(spark, small_dir):
    for r in modeling.cross_validated_auc(spark, small_dir).collect():
        assert 0 <= r.fold_auc_min <= r.fold_auc_max <= 1


def test_segment_migration_counts_every_buyer_once(spark, sf_dir):
    moves = customers.segment_migration(spark, sf_dir).collect()
    after = {r.RFM_label: r.Count for r in customers.segment_profile(spark, sf_dir).collect()}
    for label, count in after.items():
        assert sum(r.users for r in moves if r.label_after == label) == count
    for label in {r.label_before for r in moves}:
        assert sum(r.share for r in moves if r.label_before == label) == pytest.approx(1)
