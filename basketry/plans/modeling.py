"""Model jobs: the stacked purchase-model suite, its ablation, and the boosted classifier.

Fitting is the expensive part, so a session keeps what it fitted per version
of the events table: the split table, the prepared (indexed, persisted) training and test
rows, every learner's scores and the boosted model. Jobs that only read
results (cross-validated AUC, single-model scores) reuse them.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.models.backtest import backtest, week_of
from basketry.models.calibration import calibrated, fit_calibration, reliability
from basketry.models.features import WITH_RFM, WITHOUT_RFM, category_bins, fit_indexers
from basketry.models.learners import BASE_LEARNERS, class1_probability, fit, spread_for_fitting
from basketry.models.stacking import (
    PreparedSplit, prepare, run_learner, run_learners, run_suite, holdout_auc, with_predictions,
)
from basketry.models.trees import predictor_gains, split_nodes
from basketry.operators.evaluation import CELLS, auc, classification_metrics, confusion_counts, roc_curve
from basketry.operators.sampling import balanced_sample, train_test_split
from basketry.plans.carts import (
    BALANCE_SEED, build_cart_features_at_cart_time, cart_features_base, cart_features_rfm, split_rfm_features,
)
from basketry.plans.evaluation import report_on
from basketry.session import output_path
from basketry.sources.sinks import write_table
from basketry.sources.tables import shop_events

VARIANTS = {"with_rfm": WITH_RFM, "without_rfm": WITHOUT_RFM}
BOOSTED_SPLIT_SEED = 0

_lock = threading.Lock()
_cache: dict[tuple, object] = {}


def _key(spark: SparkSession, data_dir: str, *parts) -> tuple:
    """What a fitted result belongs to: the session, the folder and the exact files of its events table."""
    files = shop_events(spark, data_dir).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    version = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return (spark.sparkContext.applicationId, data_dir, tuple(version), *parts)


def _memo(key, build):
    with _lock:
        if key in _cache:
            return _cache[key]
    value = build()
    with _lock:
        _cache.setdefault(key, value)
        return _cache[key]


def rfm_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written RFM cart table with split and fold columns (shared by both variants)."""
    def build():
        features = cart_features_rfm(spark, data_dir)
        return write_table(split_rfm_features(features), "cart_features_rfm_split")
    return _memo(_key(spark, data_dir, "split"), build)


def prepared(spark: SparkSession, data_dir: str, variant: str) -> PreparedSplit:
    def build():
        return prepare(rfm_split(spark, data_dir), VARIANTS[variant], output_path(spark, f"suite_{variant}"))
    return _memo(_key(spark, data_dir, "prepared", variant), build)


def suite_predictions(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    """Test predictions of all four models for one variant, written once per session."""
    def build():
        prep = prepared(spark, data_dir, variant)
        preds = run_suite(prep).withColumn("variant", F.lit(variant))
        stored = write_table(preds, f"predictions_{variant}", os.path.join(prep.run_dir, "predictions"),
                             partition_by=["variant", "model"])
        write_table(roc_curve(stored, ["variant", "model"], "is_purchased", "p1"), f"roc_{variant}",
                    os.path.join(prep.run_dir, "roc"))
        return stored
    return _memo(_key(spark, data_dir, "suite", variant), build)


def _suite_report(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    preds = suite_predictions(spark, data_dir, variant)
    prep = prepared(spark, data_dir, variant)
    train_rows = prep.train.count()
    test_rows = prep.test.count()
    return (holdout_auc(preds)
            .select("model", "auc", F.lit(train_rows).cast("long").alias("train_rows"),
                    F.lit(test_rows).cast("long").alias("test_rows")))


def stacked_ensemble_with_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of the four models trained with the RFM segment as a predictor."""
    return _suite_report(spark, data_dir, "with_rfm")


def stacked_ensemble_without_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of the four models trained without the RFM segment, on the same split."""
    return _suite_report(spark, data_dir, "without_rfm")


def rfm_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC with and without the RFM segment per model, and the gain from it."""
    both = None
    for variant in VARIANTS:
        part = holdout_auc(suite_predictions(spark, data_dir, variant)).withColumn("variant", F.lit(variant))
        both = part if both is None else both.unionByName(part)
    test_rows = prepared(spark, data_dir, "with_rfm").test.count()
    with_auc = both.where("variant = 'with_rfm'").select("model", F.col("auc").alias("_with"))
    without_auc = both.where("variant = 'without_rfm'").select("model", F.col("auc").alias("_without"))
    return (both.join(with_auc, "model", "left").join(without_auc, "model", "left")
            .select("variant", "model", "auc", (F.col("_with") - F.col("_without")).alias("auc_gain"),
                    F.lit(test_rows).cast("long").alias("test_rows")))


def purchase_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four models with and without the RFM segment and report on their stored test predictions.

    Per variant and model: AUC and the confusion report, all on the test rows of one shared split.
    """
    stored = [suite_predictions(spark, data_dir, variant) for variant in VARIANTS]
    predictions = reduce(DataFrame.unionByName, stored)
    groups = ["variant", "model"]
    aucs = auc(predictions, groups, "is_purchased", "p1").select(*groups, "auc")
    return aucs.join(report_on(predictions), groups)


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well boosted trees trained on past weeks' carts rank the carts of each next week.

    Features and training labels are those known at the time, so the AUC is what the model would have reached in use.
    """
    features = build_cart_features_at_cart_time(spark, data_dir).withColumn("week_start", week_of("day"))
    return backtest(write_table(features, "backtest_carts"), output_path(spark, "weekly_backtest"))


def _single_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prep = prepared(spark, data_dir, "with_rfm")
    result = run_learner(prep, name)
    preds = with_predictions(result.test, result.oof.drop("fold"))
    return preds.select("event_id", "is_purchased", "p1", "predict")


def gbm_cart_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on RFM cart features: scores and classes for the test carts."""
    return _single_model(spark, data_dir, "gbm")


def random_forest_cart_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on RFM cart features: scores and classes for the test carts."""
    return _single_model(spark, data_dir, "random_forest")


def logistic_cart_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net logistic regression on RFM cart features: scores and classes for the test carts."""
    return _single_model(spark, data_dir, "logistic")


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training cart scored by each base learner fitted without its fold."""
    prep = prepared(spark, data_dir, "with_rfm")
    out = reduce(DataFrame.unionByName, [r.oof for r in run_learners(prep, BASE_LEARNERS)])
    return out.select("event_id", "model", "fold", "is_purchased", "p1")


def calibrated_cart_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test carts with each base learner's score and the purchase probability that it stands for.

    The calibration learns from out-of-fold scores of the training carts only.
    """
    prep = prepared(spark, data_dir, "with_rfm")
    parts = [calibrated(fit_calibration(r.oof, "is_purchased", "p1"), r.test, "p1") for r in run_learners(prep, BASE_LEARNERS)]
    return reduce(DataFrame.unionByName, parts).select("event_id", "model", "is_purchased", "p1", "p_calibrated")


def purchase_score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual purchase share of the test carts in ten ranges, for raw and for calibrated scores."""
    scores = calibrated_cart_scores(spark, data_dir).select("model", "is_purchased", F.inline(F.array(*[
        F.struct(F.lit(name).alias("scores"), F.col(column).alias("p")) for name, column in (("raw", "p1"), ("calibrated", "p_calibrated"))])))
    return reliability(scores, ["model", "scores"], "is_purchased", "p")


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled out-of-fold AUC per base learner, with the range of per-fold AUCs."""
    oof = out_of_fold_scores(spark, data_dir)
    pooled = auc(oof, ["model"], "is_purchased", "p1").select(
        "model", (F.col("positives") + F.col("negatives")).alias("rows"), F.col("auc").alias("cv_auc"))
    per_fold = auc(oof, ["model", "fold"], "is_purchased", "p1").groupBy("model").agg(
        F.min("auc").alias("fold_auc_min"), F.max("auc").alias("fold_auc_max"))
    return pooled.join(per_fold, "model", "left")


@dataclass
class BoostedFit:
    model: PipelineModel      # level ranks + assembler + GBT
    train_rows: int
    test: DataFrame           # test rows with is_purchased, p1, predict
    model_path: str


def boosted_fit(spark: SparkSession, data_dir: str) -> BoostedFit:
    """Balanced sample (seed 27) of the base cart table, 75/25 split (seed 0), boosted trees."""
    def build():
        base = cart_features_base(spark, data_dir)
        sample = balanced_sample(base, "is_purchased", "event_id", BALANCE_SEED)
        split = write_table(train_test_split(sample, "event_id", BOOSTED_SPLIT_SEED, 0.75),
                            "boosted_split")
        spec = WITHOUT_RFM
        # The vocabularies of the whole balanced sample set how many levels must stay apart.
        index_model = fit_indexers(split, spec)
        labelled = split.withColumn("label", F.col("is_purchased").cast("double"))
        train = spread_for_fitting(labelled.where("split = 'train'")).persist()
        model = fit("boosted", train, spec, category_bins(index_model))
        path = output_path(spark, "boosted_model")
        model.write().overwrite().save(path)
        test = score_boosted(model, labelled.where("split = 'test'"))
        test = write_table(test, "boosted_test_scores")
        train_rows = train.count()
        train.unpersist()
        return BoostedFit(model, train_rows, test, path)
    return _memo(_key(spark, data_dir, "boosted"), build)


def score_boosted(model: PipelineModel, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    scored = class1_probability(model.transform(rows))
    return scored.select("event_id", F.col("is_purchased").cast("int"), "p1",
                         (F.col("p1") >= threshold).cast("int").alias("predict"))


def boosted_cart_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy, precision, recall and weighted F0.5 of the boosted classifier."""
    fit = boosted_fit(spark, data_dir)
    counts = confusion_counts(fit.test.withColumn("_g", F.lit(1)), ["_g"], "is_purchased", "predict")
    metrics = classification_metrics(counts, ["_g"])
    test_rows = fit.test.count()
    return metrics.select(F.lit(fit.train_rows).cast("long").alias("train_rows"),
                          F.lit(test_rows).cast("long").alias("test_rows"),
                          "accuracy", "precision", "recall", "f_half_weighted")


def boosted_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test carts of the boosted classifier per actual and predicted class, with their share of all test carts.

    Always four rows; without test carts, the shares are null.
    """
    cells = boosted_fit(spark, data_dir).test.agg(*[
        F.count_if((F.col("is_purchased") == actual) & (F.col("predict") == predicted)).alias(f"n{predicted}{actual}")
        for predicted, actual in CELLS])
    return cells.select(F.inline(F.array(*[
        F.struct(F.lit(actual).alias("actual"), F.lit(predicted).alias("predicted"), F.col(f"n{predicted}{actual}").alias("carts"),
                 F.try_divide(F.col(f"n{predicted}{actual}").cast("double"), F.expr("n00 + n01 + n10 + n11")).alias("share"))
        for predicted, actual in CELLS])))


def boosted_feature_importance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Predictors of the boosted classifier ranked by their share of total split gain."""
    fit = boosted_fit(spark, data_dir)
    gbt = fit.model.stages[-1]
    names = [*WITHOUT_RFM.categorical, *WITHOUT_RFM.numeric]
    weights = gbt.featureImportances.toArray().tolist()
    rows = sorted(zip(names, weights), key=lambda nw: (-nw[1], nw[0]))[:k]
    data = [(i + 1, n, float(w)) for i, (n, w) in enumerate(rows)]
    return spark.createDataFrame(data, "rank int, feature string, importance double")


def boosted_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the boosted classifier splits on each predictor, and what a split gains on average and in all."""
    nodes = split_nodes(spark, boosted_fit(spark, data_dir).model_path, [*WITHOUT_RFM.categorical, *WITHOUT_RFM.numeric])
    return predictor_gains(nodes)


def predict_cart_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled cart of the base table scored by the fitted boosted classifier."""
    fit = boosted_fit(spark, data_dir)
    return score_boosted(fit.model, cart_features_base(spark, data_dir))
