"""Gradient-boosted trees, fitted for all folds of a cross-validation at once.

Boosting is a long chain of short steps: every level of every tree needs sums over all rows. Fitted one by one, the models of
a cross-validation repeat that chain on nearly the same rows. Here they grow side by side, so one pass over the rows serves
a level of all of them. Rows are kept as bin numbers. Each pass sums the residuals per node and bin in every partition,
adds the sums up by node across the cluster and sends only the best split of each node to the driver.

Trees fit the gradient of the logistic loss. A category's levels are ordered by their purchase share in the rows that a model
learns from, and are never merged; numbers are cut at quantiles.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.models.features import FeatureSpec
from basketry.sources.sinks import write_table

TREES, DEPTH, RATE, ROWS_PER_LEAF = 50, 5, 0.1, 10
# Rows that are handled together in a task.
BLOCK = 200_000
# Residuals are whole multiples of this, so that the order of adding them doesn't matter.
UNIT = 2.0 ** -20


@dataclass(frozen=True)
class Bins:
    """Numbers the bins of all predictors in one row: first the levels of each category, then the ranges between ``cuts``."""
    categories: list[str]     # columns with the number of the level
    numbers: list[str]
    cuts: list[np.ndarray]    # per number: the upper ends of its bins but the last
    sizes: list[int]          # bins per predictor

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum([0, *self.sizes[:-1]])

    def of(self, frame: pd.DataFrame) -> np.ndarray:
        """The bin of every predictor, one row per row of ``frame``. Missing numbers are above all others."""
        found = [np.minimum(frame[c].to_numpy(np.float64), size - 1) for c, size in zip(self.categories, self.sizes)]
        found += [np.searchsorted(cuts, frame[c].to_numpy(np.float64)) for c, cuts in zip(self.numbers, self.cuts, strict=True)]
        return (np.stack(found, axis=1) + self.starts).astype(np.int32)


@dataclass
class Tree:
    """Rows go to the second child, which follows the first, if their bin stands after ``cut``; leaves have the child -1."""
    predictor: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray

    @staticmethod
    def leaf(value: float = 0.0) -> Tree:
        return Tree(np.array([-1]), np.array([0]), np.array([-1]), np.array([value]))

    def at(self, bins: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The leaf of each row; ``place`` has each bin's place among those of its predictor."""
        node = np.zeros(len(bins), np.int64)
        while (inner := np.flatnonzero(self.child[node] >= 0)).size:
            here = node[inner]
            node[inner] = self.child[here] + (place[bins[inner, self.predictor[here]]] > self.cut[here])
        return node

    def split(self, node: int, predictor: int, cut: int, values: tuple[float, float]) -> None:
        self.predictor[node], self.cut[node], self.child[node] = predictor, cut, len(self.child)
        new = Tree.leaf()
        self.predictor, self.cut, self.child = (np.r_[getattr(self, c), getattr(new, c), getattr(new, c)] for c in ("predictor", "cut", "child"))
        self.value = np.r_[self.value, values]


def added(parts: Iterable[tuple], width: int) -> np.ndarray:
    """Rows and residuals of ``width`` bins, summed over parts that list their filled bins."""
    at, rows, hits = (np.concatenate(x) for x in zip(*parts, strict=True))
    return np.stack([np.bincount(at, rows, width), np.bincount(at, hits, width)])


def best_split(total: np.ndarray, order: np.ndarray, sizes: list[int]) -> tuple[float, tuple | None]:
    """The mean residual of a node, and its best split: predictor, last place on the left, and the children's means.

    ``total`` has the number of rows and their summed residuals per bin; ``order`` lists the bins by place.
    """
    rows, hits = total[:, :sizes[0]].sum(axis=1)
    if not rows:
        return 0.0, None
    # Every row is in one bin of each predictor, so each predictor adds the node's totals.
    before = np.repeat(np.arange(len(sizes)), sizes)
    left, left_hits = np.cumsum(total[:, order], axis=1) - before * np.array([[rows], [hits]])
    cuts = np.flatnonzero((left >= ROWS_PER_LEAF) & (rows - left >= ROWS_PER_LEAF))
    left, left_hits = left[cuts], left_hits[cuts]
    gain = left_hits ** 2 / left + (hits - left_hits) ** 2 / (rows - left) - hits ** 2 / rows
    if not len(cuts) or gain.max() <= 1e-9 * (1 + hits ** 2 / rows):
        return hits / rows * UNIT, None
    top = int(gain.argmax())
    predictor = int(before[cuts[top]])
    means = left_hits[top] / left[top] * UNIT, (hits - left_hits[top]) / (rows - left[top]) * UNIT
    return hits / rows * UNIT, (predictor, int(cuts[top]) - sum(sizes[:predictor]), means)


@dataclass
class BoostedModel:
    bins: Bins
    place: np.ndarray
    trees: list[Tree]         # their values already hold the learning rate

    def scores(self, rows: DataFrame, label: str) -> DataFrame:
        """``event_id``, ``label`` and ``p1``, the probability of class 1."""
        bins, place, trees = self.bins, self.place, self.trees

        @F.pandas_udf("double")
        def probability(frame: pd.DataFrame) -> pd.Series:
            found = bins.of(frame)
            return pd.Series(1 / (1 + np.exp(-2 * sum(tree.value[tree.at(found, place)] for tree in trees))))

        return rows.select("event_id", label, probability(F.struct(*bins.categories, *bins.numbers)).alias("p1"))

    def save(self, path: str) -> None:
        """Store the trees' nodes, and each bin with its place and upper end."""
        spark, bins = SparkSession.active(), self.bins
        nodes = [(t, n, int(x.predictor[n]), int(x.cut[n]), int(x.child[n]), float(x.value[n])) for t, x in enumerate(self.trees) for n in range(len(x.child))]
        write_table(spark.createDataFrame(nodes, "tree int, node int, predictor int, cut int, child int, value double"), "trees", os.path.join(path, "trees"))
        ends = [[None] * n for n in bins.sizes[:len(bins.categories)]] + [[*map(float, c), None] for c in bins.cuts]
        rows = [(j, name, b, int(self.place[bins.starts[j] + b]), end)
                for j, name in enumerate([*bins.categories, *bins.numbers]) for b, end in enumerate(ends[j])]
        write_table(spark.createDataFrame(rows, "predictor int, name string, bin int, place int, upper double"), "bins", os.path.join(path, "bins"))


def fit_boosting(rows: DataFrame, spec: FeatureSpec, max_bins: int, left_out: list[int | None]) -> list[BoostedModel]:
    """One model for each of ``left_out``: fitted on the ``rows`` outside that ``fold``, or on all rows for None.

    ``rows`` have the number of each category's level (``<col>_idx``) and a double ``label``.
    """
    context = rows.sparkSession.sparkContext
    quantiles = rows.approxQuantile(list(spec.numeric), [i / max_bins for i in range(1, max_bins + 1)], 0.25 / max_bins)
    cuts = [np.unique(np.array(q, np.float64)) for q in quantiles]
    categories = [f"{c}_idx" for c in spec.categorical]
    last = rows.agg(*[F.max(F.when(F.col(c).isNotNull(), F.col(f"{c}_idx"))) for c in spec.categorical]).first()
    # The last level of each category is for null and values not seen here.
    bins = Bins(categories, list(spec.numeric), cuts, [*(1 if n is None else int(n) + 2 for n in last), *(len(c) + 1 for c in cuts)])
    width, models = sum(bins.sizes), range(len(left_out))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= BLOCK:
                yield packed(pd.concat(held))
                held = []
        if held:
            yield packed(pd.concat(held))

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bins": [bins.of(frame).tobytes()], "label": [(2 * frame["label"].to_numpy() - 1).astype(np.int8).tobytes()],
                             "fold": [frame["fold"].to_numpy(np.int32).tobytes()]})

    def unpacked(row) -> tuple:
        label = np.frombuffer(row["label"], np.int8)
        return (np.frombuffer(row["bins"], np.int32).reshape(len(label), -1), label, np.frombuffer(row["fold"], np.int32),
                np.zeros((len(left_out), len(label))))

    def sums(blocks: Iterator[tuple], trees: list[Tree], open_nodes: list[list[int]], first: bool, place: np.ndarray) -> Iterator[tuple]:
        """Rows and residuals per bin of every open node."""
        totals = [np.zeros((2, len(nodes) * width)) for nodes in open_nodes]
        for found, label, fold, score in blocks:
            for k in models:
                if not open_nodes[k]:
                    continue
                slot = np.full(len(trees[k].child), -1)
                slot[open_nodes[k]] = np.arange(len(open_nodes[k]))
                at = slot[trees[k].at(found, place[k])]
                used = np.flatnonzero((at >= 0) & (fold != left_out[k]) if left_out[k] is not None else at >= 0)
                index = (at[used, None] * width + found[used]).ravel()
                residual = label[used] * (1.0 if first else 4 / (1 + np.exp(2 * label[used] * score[k, used])))
                totals[k][0] += np.bincount(index, minlength=totals[k].shape[1])
                totals[k][1] += np.bincount(index, np.repeat(np.rint(residual / UNIT), found.shape[1]), totals[k].shape[1])
        for k in models:
            for i, node in enumerate(open_nodes[k]):
                total = totals[k][:, i * width:(i + 1) * width]
                filled = np.flatnonzero(total[0])
                yield (k, node), (filled.astype(np.int32), total[0, filled].astype(np.int32), total[1, filled])

    def moved(block: tuple, trees: list[Tree], place: np.ndarray) -> tuple:
        found, label, fold, score = block
        return found, label, fold, score + np.stack([trees[k].value[trees[k].at(found, place[k])] for k in models])

    fold = F.col("fold") if "fold" in rows.columns else F.lit(0).alias("fold")
    tasks = context.defaultParallelism
    # Each partition sends sums of the same size, however few its rows are.
    state = rows.select(*categories, *spec.numeric, "label", fold).coalesce(tasks).mapInPandas(
        pack, "bins binary, label binary, fold binary").rdd.map(unpacked).persist(StorageLevel.MEMORY_AND_DISK)
    roots, place = [Tree.leaf() for _ in models], np.tile(np.concatenate([np.arange(n) for n in bins.sizes]), (len(left_out), 1))
    unordered = place
    shares = dict(state.mapPartitions(lambda blocks: sums(blocks, roots, [[0] for _ in models], True, unordered))
                  .groupByKey(tasks).mapValues(lambda parts: added(parts, width)).collect())
    order = np.tile(np.arange(width), (len(left_out), 1))
    for k in models:
        count, hits = shares.get((k, 0), np.zeros((2, width)))
        share = np.where(count > 0, hits / np.maximum(count, 1), np.inf)
        for j in range(len(categories)):
            here = slice(bins.starts[j], bins.starts[j] + bins.sizes[j])
            share[here.stop - 1] = np.inf
            order[k, here] = bins.starts[j] + np.argsort(share[here], kind="stable")
            place[k, order[k, here]] = np.arange(bins.sizes[j])
    known = context.broadcast((place, order))
    grown: list[list[Tree]] = [[] for _ in models]
    before = None
    for number in range(TREES):
        trees, open_nodes = [Tree.leaf() for _ in models], [[0] for _ in models]
        for _ in range(DEPTH):
            if not any(open_nodes):
                break
            now, todo, first = trees, open_nodes, number == 0
            found = (state.mapPartitions(lambda blocks: sums(blocks, now, todo, first, known.value[0])).groupByKey(tasks)
                     .map(lambda x: (x[0], best_split(added(x[1], width), known.value[1][x[0][0]], bins.sizes))).collect())
            open_nodes = [[] for _ in models]
            for (k, node), (mean, split) in sorted(found, key=lambda x: x[0]):
                trees[k].value[node] = mean
                if split:
                    open_nodes[k] += [len(trees[k].child), len(trees[k].child) + 1]
                    trees[k].split(node, *split)
        for k in models:
            trees[k].value = trees[k].value * (1.0 if number == 0 else RATE)
            grown[k].append(trees[k])
        if before:
            before.unpersist()
        # The next pass stores the new scores, and then the old ones can go.
        before, done = state, trees
        state = before.map(lambda block: moved(block, done, known.value[0])).persist(StorageLevel.MEMORY_AND_DISK)
    before.unpersist()
    state.unpersist()
    known.unpersist()
    return [BoostedModel(bins, place[k], grown[k]) for k in models]
