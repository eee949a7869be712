"""The purchase classifiers and how they turn features into a class-1 probability."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.models.boosting import BoostedModel, fit_boosting
from basketry.models.features import FeatureSpec, linear_stages, purchase_share_ranks, tree_assembler
from basketry.models.forest import ForestModel, fit_forest

BASE_LEARNERS = ["gbm", "random_forest", "logistic"]
SEED = 5
Model = PipelineModel | ForestModel | BoostedModel


def make_learner(name: str, spec: FeatureSpec, max_bins: int, label: str = "label"):
    """Stages after indexing for one of MLlib's learners.

    random_forest: 50 trees, depth up to 20, sqrt(p) features tried per split.
    logistic: binomial, elastic-net mixing 0.5 with a small penalty, standardised inputs.
    """
    if name == "random_forest":
        return [tree_assembler(spec), RandomForestClassifier(
            labelCol=label, featuresCol="features", numTrees=50, maxDepth=20,
            featureSubsetStrategy="sqrt", maxBins=max_bins, seed=SEED, cacheNodeIds=True)]
    if name == "logistic":
        return [*linear_stages(spec), LogisticRegression(
            labelCol=label, featuresCol="features", family="binomial", elasticNetParam=0.5,
            regParam=0.001, standardization=True, maxIter=100)]
    if name == "boosted":
        return [tree_assembler(spec), GBTClassifier(
            labelCol=label, featuresCol="features", maxIter=100, maxDepth=6, stepSize=0.1,
            maxBins=max_bins, seed=SEED)]
    raise ValueError(f"unknown learner {name}")


def fit(name: str, indexed: DataFrame, spec: FeatureSpec, max_bins: int) -> Model:
    """Fit one learner on rows that already carry ``<col>_idx`` indices and a double ``label``."""
    if name == "gbm":
        return fit_boosting(indexed, spec, max_bins, [None])[0]
    ranks = [] if name == "logistic" else purchase_share_ranks(indexed, spec)
    stages = [*ranks, *make_learner(name, spec, max_bins)]
    return fit_forest(indexed, stages[:-1], stages[-1]) if name == "random_forest" else Pipeline(stages=stages).fit(indexed)


def fit_without_folds(name: str, indexed: DataFrame, spec: FeatureSpec, max_bins: int, left_out: list[int | None]) -> list[Model]:
    """For each of ``left_out``, one learner fitted on the rows outside that ``fold``, or on all rows for None."""
    if name == "gbm":
        return fit_boosting(indexed, spec, max_bins, left_out)
    if name == "logistic":
        # Every step adds up one set of sums per partition, as long as all levels together. The fits share the cores, so few
        # partitions keep all of these busy; up to four are added up without a shuffle.
        indexed = indexed.coalesce(max(4, indexed.sparkSession.sparkContext.defaultParallelism // len(left_out)))
    with ThreadPoolExecutor(len(left_out)) as pool:
        return list(pool.map(lambda f: fit(name, indexed if f is None else indexed.where(F.col("fold") != f), spec, max_bins), left_out))


def save(model: Model, path: str) -> None:
    model.write().overwrite().save(path) if isinstance(model, PipelineModel) else model.save(path)


def scores(model: Model, rows: DataFrame, label: str) -> DataFrame:
    """``event_id``, ``label`` and ``p1`` of every row."""
    if not isinstance(model, PipelineModel):
        return model.scores(rows, label)
    return class1_probability(model.transform(rows)).select("event_id", label, "p1")


def class1_probability(scored: DataFrame) -> DataFrame:
    """Replace MLlib's output vectors by ``p1``, the probability of class 1."""
    return (scored.withColumn("p1", vector_to_array(F.col("probability"))[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def spread_for_fitting(df: DataFrame) -> DataFrame:
    """At least one partition per core: every fit makes dozens of passes over its input."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
