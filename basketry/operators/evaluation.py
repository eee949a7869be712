"""Evaluation tables for scored predictions.

Input rows carry group columns (e.g. variant, model), a 0/1 ``label``, a
``score`` (probability of class 1) and, where needed, a 0/1 ``prediction``.
Curve-based metrics first reduce rows to one per distinct score with positive
and negative counts, then use distributed running totals, so no group is ever
sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.stats import accuracy_tests, mcnemar_p_value, normal_p_value
from basketry.operators.ranking import running_totals


def score_counts(scored: DataFrame, groups: list[str], label: str, score: str) -> DataFrame:
    """One row per (group, distinct score): ``pos`` and ``neg`` row counts."""
    return scored.groupBy(*groups, score).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"))


def cumulative_counts(counts: DataFrame, groups: list[str], score: str) -> DataFrame:
    """Per distinct score: rows at or above it (``tp``, ``fp``) and group totals ``P``, ``N``."""
    cum = running_totals(counts, groups, score, {"pos": F.col("pos"), "neg": F.col("neg")})
    return cum.select(*groups, score, "pos", "neg",
                      (F.col("total_pos") - F.col("cum_pos") + F.col("pos")).alias("tp"),
                      (F.col("total_neg") - F.col("cum_neg") + F.col("neg")).alias("fp"),
                      (F.col("cum_neg") - F.col("neg")).alias("neg_below"),
                      F.col("total_pos").alias("P"), F.col("total_neg").alias("N"))


def roc_curve(scored: DataFrame, groups: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """True and false positive rates per distinct score threshold, plus one origin row per group."""
    cum = cumulative_counts(score_counts(scored, groups, label, score), groups, score)
    points = cum.select(*groups, F.col(score).cast("double").alias("threshold"),
                        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
                        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"))
    origin = scored.select(*groups).distinct().select(
        *groups, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"))
    return points.unionByName(origin)


def _auc_from_counts(cum: DataFrame, groups: list[str]) -> DataFrame:
    """Mann-Whitney AUC: each positive beats the negatives below it and ties count half."""
    return cum.groupBy(*groups).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_wins")
    ).select(*groups, "positives", "negatives",
             F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                    F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"))


def auc(scored: DataFrame, groups: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact AUC per group with positive and negative counts; null if a class is absent."""
    cum = cumulative_counts(score_counts(scored, groups, label, score), groups, score)
    return _auc_from_counts(cum, groups)


def binned_auc(scored: DataFrame, groups: list[str], label: str = "label", score: str = "score",
               bins: int = 1000) -> DataFrame:
    """AUC from scores cut into ``bins`` equal-width bins on [0, 1] (ties within a bin count half).

    Each group reduces to at most ``bins`` rows before any ordering, so the
    window runs over a bounded table.
    """
    binned = scored.withColumn("_bin", F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)),
                                               F.lit(bins - 1)).cast("int"))
    counts = score_counts(binned, groups, label, "_bin")
    below = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*groups)
    cum = counts.select(*groups, "pos", "neg",
                        F.coalesce(F.sum("neg").over(below), F.lit(0)).alias("neg_below"),
                        F.sum("pos").over(everything).alias("P"), F.sum("neg").over(everything).alias("N"))
    return _auc_from_counts(cum, groups)


def max_f1_threshold(scored: DataFrame, groups: list[str], label: str = "label",
                     score: str = "score") -> DataFrame:
    """The threshold t (predict 1 where score >= t) with the highest F1; ties go to the larger t."""
    cum = cumulative_counts(score_counts(scored, groups, label, score), groups, score)
    fn = F.col("P") - F.col("tp")
    f1 = F.coalesce(F.try_divide(2.0 * F.col("tp"), 2.0 * F.col("tp") + F.col("fp") + fn), F.lit(0.0))
    cand = cum.select(*groups, F.col(score).cast("double").alias("threshold"), f1.alias("f1"),
                      F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
                      F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"))
    best = cand.groupBy(*groups).agg(F.max_by(F.struct("threshold", "f1", "precision", "recall"),
                                              F.struct("f1", "threshold")).alias("b"))
    return best.select(*groups, "b.threshold", "b.f1", "b.precision", "b.recall")


CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def confusion_cells(scored: DataFrame, groups: list[str], label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """Row counts of all four (prediction, reference) cells per group, empty cells included."""
    spark = scored.sparkSession
    grid = spark.createDataFrame(CELLS, "prediction int, reference int")
    present = scored.select(*groups).distinct()
    counts = scored.groupBy(*groups, F.col(prediction).cast("int").alias("prediction"),
                            F.col(label).cast("int").alias("reference")).agg(F.count("*").alias("freq"))
    return (present.crossJoin(F.broadcast(grid))
            .join(counts, [*groups, "prediction", "reference"], "left")
            .select(*groups, "prediction", "reference", F.coalesce("freq", F.lit(0)).alias("freq")))


def confusion_shares(cells: DataFrame, groups: list[str]) -> DataFrame:
    """Each cell's share of its actual class, and ``good`` on the diagonal, ``bad`` off it."""
    per_class = Window.partitionBy(*groups, "reference")
    return cells.select(
        *groups, "prediction", "reference", "freq",
        F.try_divide(F.col("freq").cast("double"), F.sum("freq").over(per_class)).alias("prop"),
        F.when(F.col("prediction") == F.col("reference"), "good").otherwise("bad").alias("goodbad"))


def confusion_normalized(cells: DataFrame, groups: list[str]) -> DataFrame:
    """Each cell as a share of all rows of its group."""
    per_group = Window.partitionBy(*groups)
    return cells.select(*groups, F.col("reference").alias("actual"), F.col("prediction").alias("predicted"),
                        F.try_divide(F.col("freq").cast("double"), F.sum("freq").over(per_group)).alias("share"))


def confusion_counts(scored: DataFrame, groups: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """a = (pred 0, actual 0), b = (0, 1), c = (1, 0), d = (1, 1) per group."""
    p, y = F.col(prediction), F.col(label)
    return scored.groupBy(*groups).agg(
        F.count_if((p == 0) & (y == 0)).alias("a"), F.count_if((p == 0) & (y == 1)).alias("b"),
        F.count_if((p == 1) & (y == 0)).alias("c"), F.count_if((p == 1) & (y == 1)).alias("d"))


def counts_of_cells(cells: DataFrame, groups: list[str]) -> DataFrame:
    """The counts a to d, as ``confusion_counts`` gives them, from a table of the four cells."""
    return cells.groupBy(*groups).agg(*[
        F.sum(F.when((F.col("prediction") == p) & (F.col("reference") == y), F.col("freq")).otherwise(0)).alias(name)
        for name, (p, y) in zip("abcd", CELLS, strict=True)])


def confusion_report(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Accuracy with exact interval and tests, kappa and class-wise rates, class 0 positive."""
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d

    def div(x, y):
        return F.try_divide(x, y)

    nir = div(F.greatest(a + c, b + d), n)
    accuracy = div(a + d, n)
    expected = div((a + b) * (a + c) + (c + d) * (b + d), n * n)
    base = counts.select(*groups, "a", "b", "c", "d", accuracy.alias("accuracy"), nir.alias("nir"),
                         div(accuracy - expected, 1.0 - expected).alias("kappa"),
                         (F.col("a") + F.col("d")).alias("_correct"), n.alias("_n"))
    with_tests = base.withColumn("_t", accuracy_tests(F.col("_correct"), F.col("_n"), F.col("nir")))
    sens, spec = div(a, a + c), div(d, b + d)
    return with_tests.select(
        *groups, "a", "b", "c", "d", "accuracy", "_t.acc_lower", "_t.acc_upper", "nir", "_t.p_acc_gt_nir",
        "kappa", mcnemar_p_value(F.col("b"), F.col("c")).alias("mcnemar_p"),
        sens.alias("sensitivity"), spec.alias("specificity"),
        div(a, a + b).alias("pos_pred_value"), div(d, c + d).alias("neg_pred_value"),
        div(a + c, n).alias("prevalence"), div(a, n).alias("detection_rate"),
        div(a + b, n).alias("detection_prevalence"), ((sens + spec) / 2.0).alias("balanced_accuracy"))


def classification_metrics(counts: DataFrame, groups: list[str], beta: float = 0.5) -> DataFrame:
    """Accuracy, precision and recall of class 1, and support-weighted F-beta over both classes.

    Any ratio whose denominator is 0 counts as 0.
    """
    tn, fn, fp, tp = (F.col(x).cast("double") for x in "abcd")
    n = tn + fn + fp + tp

    def div0(x, y):
        return F.coalesce(F.try_divide(x, y), F.lit(0.0))

    b2 = beta * beta

    def fbeta(prec, rec):
        return div0((1 + b2) * prec * rec, b2 * prec + rec)

    p1, r1 = div0(tp, tp + fp), div0(tp, tp + fn)
    p0, r0 = div0(tn, tn + fn), div0(tn, tn + fp)
    weighted = div0(fbeta(p1, r1) * (tp + fn) + fbeta(p0, r0) * (tn + fp), n)
    return counts.select(*groups, div0(tp + tn, n).alias("accuracy"), p1.alias("precision"),
                         r1.alias("recall"), weighted.alias("f_half_weighted"))


def side_by_side(scored: DataFrame, key: list[str], model_col: str, models: list[str],
                 label: str, score: str, prediction: str) -> DataFrame:
    """One row per key with each model's score and prediction as columns, and ``agree``.

    A single conditional aggregation (one shuffle on the key) builds the wide row.
    """
    is_model = {m: F.col(model_col) == F.lit(m) for m in models}
    cols = []
    for m in models:
        cols.append(F.max(F.when(is_model[m], F.col(score))).alias(f"{m}_p1"))
        cols.append(F.max(F.when(is_model[m], F.col(prediction))).alias(f"{m}_predict"))
    wide = scored.groupBy(*key).agg(F.max(label).alias(label), *cols)
    preds = [F.col(f"{m}_predict") for m in models]
    agree = F.coalesce(F.greatest(*preds) == F.least(*preds), F.lit(False))
    for p in preds:
        agree = agree & p.isNotNull()
    return wide.withColumn("agree", agree)


def paired_auc_test(pairs: DataFrame, groups: list[str], label: str, first: str, second: str) -> DataFrame:
    """DeLong's test whether the score ``second`` ranks the same rows better than ``first``, per group.

    Returns ``first_auc``, ``second_auc``, ``auc_diff`` (second minus first), ``std_error`` and ``p_value``. A row's placement
    is the share of the other class that it is ranked rightly against, ties half. The standard error comes from how far a
    row's two placements differ. AUCs are null if a class is absent, ``std_error`` if one has a single row, and ``p_value``
    also if the error is 0.
    """
    scores = pairs.select(*groups, "row_id", F.col(label).alias("label"), F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col(first).alias("score")), F.struct(F.lit(1).alias("side"), F.col(second).alias("score")))).alias("x")
    ).select(*groups, "row_id", "label", "x.*")
    sides = [*groups, "side"]
    counts = cumulative_counts(score_counts(scores, sides, "label", "score"), sides, "score")
    # Twice the number of rows of the other class on the right side, so that ties stay whole.
    placed = counts.select(*sides, "score", "P", "N", (2 * F.col("neg_below") + F.col("neg")).alias("below"),
                           (2 * F.col("tp") - F.col("pos")).alias("above"))
    rows = (scores.join(placed, [*sides, "score"]).withColumn("rank", F.when(F.col("label") == 1, F.col("below")).otherwise(F.col("above")))
            .groupBy(*groups, "row_id", "label", "P", "N").agg(*[F.sum(F.when(F.col("side") == k, F.col("rank"))).alias(f"r{k}") for k in (0, 1)]))

    def variance(of: int, others: str) -> Column:
        return F.try_divide(F.var_samp(F.when(F.col("label") == of, F.try_divide((F.col("r1") - F.col("r0")).cast("double"), 2 * F.col(others)))),
                            F.sum(F.when(F.col("label") == of, 1)))

    def area(side: int) -> Column:
        return F.try_divide(F.sum(F.when(F.col("label") == 1, F.col(f"r{side}"))).cast("double"), F.max(F.col("P").cast("double") * F.col("N") * 2))

    tested = rows.groupBy(*groups).agg(area(0).alias("first_auc"), area(1).alias("second_auc"), F.sqrt(variance(1, "N") + variance(0, "P")).alias("std_error"))
    tested = tested.withColumn("auc_diff", F.col("second_auc") - F.col("first_auc"))
    return tested.select(*groups, "first_auc", "second_auc", "auc_diff", "std_error",
                         normal_p_value(F.try_divide("auc_diff", "std_error")).alias("p_value"))
