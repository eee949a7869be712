"""A random forest whose trees stay deep on large tables.

MLlib keeps counts for every candidate split of every open node in every partition. That suits the few nodes at the top of
a tree, but deep trees have so many nodes that the counts outgrow the rows. So MLlib grows only the top of each tree, until
a leaf holds about ``ROWS_PER_GROUP`` rows. The rows of each leaf then meet in one task, which grows the rest of the tree from
the rows themselves. Both parts draw their rows with replacement and try the same number of random predictors per split.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.sinks import write_table

ROWS_PER_GROUP = 100_000
# Rows that travel together.
ROWS_PER_BLOCK = 10_000
TREES_SCHEMA = "tree int, leaf int, predictor array<int>, threshold array<double>, child array<int>, share array<double>"
# Cumulative chances of a row to be drawn 0, 1, 2, ... times when as many rows are drawn as there are.
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)]).tolist()
# Votes are added as whole multiples of this, so that their order doesn't matter.
VOTE = 2.0 ** -40


def grow(x: np.ndarray, label: np.ndarray, weight: np.ndarray, depth: int, tried: int, rng: np.random.Generator) -> list[np.ndarray]:
    """One tree over the rows ``x``: predictor, threshold, first child and share of class 1 of each node, level by level.

    Larger values go to the second child, which follows the first; leaves have the child -1. Splits minimise Gini impurity.
    """
    purity = lambda ones, total: (ones ** 2 + (total - ones) ** 2) / total
    orders = [np.argsort(column, kind="stable") for column in x.T]
    rows, node, hits = np.arange(len(x)), np.zeros(len(x), np.int64), weight * label
    levels, size, total_nodes = [], 1, 1
    for level in range(depth + 1):
        total, ones = np.bincount(node[rows], weight[rows], size), np.bincount(node[rows], hits[rows], size)
        best, predictor, threshold = purity(ones, total) * (1 + 1e-12), np.full(size, -1), np.zeros(size)
        trying = rng.random((size, x.shape[1])).argsort(axis=1).argsort(axis=1) < tried
        trying &= ((ones > 0) & (ones < total) & (level < depth))[:, None]
        for j, order in enumerate(orders):
            order = order[trying[node[order], j]]
            if not len(order):
                continue
            # Small integers are sorted in linear time.
            order = order[np.argsort(node[order].astype(np.uint16 if size < 2 ** 16 else np.int64), kind="stable")]
            at, values = node[order], x[order, j]
            cuts = np.flatnonzero((at[1:] == at[:-1]) & (values[1:] > values[:-1]))
            if not len(cuts):
                continue
            starts, of = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]), at[cuts]
            left, left_ones = np.cumsum(weight[order]), np.cumsum(hits[order])
            before, before_ones = np.zeros(size), np.zeros(size)
            before[at[starts]], before_ones[at[starts]] = left[starts] - weight[order[starts]], left_ones[starts] - hits[order[starts]]
            left, left_ones = left[cuts] - before[of], left_ones[cuts] - before_ones[of]
            found = purity(left_ones, left) + purity(ones[of] - left_ones, total[of] - left)
            groups = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            most = np.maximum.reduceat(found, groups)
            top = np.flatnonzero(found == np.repeat(most, np.diff(np.r_[groups, len(of)])))
            nodes, first = np.unique(of[top], return_index=True)
            cut, better = cuts[top[first]], most > best[nodes]
            low, high = values[cut], values[cut + 1]
            middle = low + (high - low) / 2
            best[nodes[better]], predictor[nodes[better]] = most[better], j
            threshold[nodes[better]] = np.where(middle < high, middle, low)[better]
        split = predictor >= 0
        pair = 2 * (np.cumsum(split) - 1)
        levels.append((predictor, threshold, np.where(split, total_nodes + pair, -1), ones / total))
        if not split.any():
            break
        rows, orders = rows[split[node[rows]]], [order[split[node[order]]] for order in orders]
        node[rows] = pair[node[rows]] + (x[rows, predictor[node[rows]]] > threshold[node[rows]])
        size = 2 * int(split.sum())
        total_nodes += size
    return [np.concatenate(part) for part in zip(*levels, strict=True)]


def shares(x: np.ndarray, predictor: np.ndarray, threshold: np.ndarray, child: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The share of class 1 in the leaf of each row."""
    at = np.zeros(len(x), np.int64)
    while (inner := np.flatnonzero(child[at] >= 0)).size:
        here = at[inner]
        at[inner] = child[here] + (x[inner, predictor[here]] > threshold[here])
    return share[at]


def _larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``ROWS_PER_BLOCK``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_PER_BLOCK:
            yield pa.concat_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.concat_batches(held)


def _matrix(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Values of ``columns``, one row per column, missing ones above all others."""
    return np.nan_to_num(np.stack([batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns]), nan=1e300)


def _lists(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """An array column whose entries are all equally long: one row per entry of the arrays."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1).T


def _by_leaf(leaf: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The ``chosen`` positions by leaf."""
    chosen = chosen[np.argsort(leaf[chosen], kind="stable")]
    for part in np.split(chosen, np.flatnonzero(np.diff(leaf[chosen])) + 1):
        if len(part):
            yield int(leaf[part[0]]), part


def _joined(parts: pd.Series, rows: int) -> np.ndarray:
    """Packed matrices of ``rows`` rows side by side."""
    return np.concatenate([np.frombuffer(part).reshape(rows, -1) for part in parts], axis=1)


@dataclass
class ForestModel:
    top: PipelineModel        # level ranks, assembler and the tops of the trees
    trees: DataFrame          # what grows from each leaf of the tops
    predictors: list[str]

    def _at_leaves(self, rows: DataFrame, *columns: str | Column) -> DataFrame:
        """Each row with its leaves in the tops of all trees."""
        return self.top.transform(rows).select(*columns, *self.predictors, vector_to_array("leaf").alias("leaves"))

    def scores(self, rows: DataFrame, label: str) -> DataFrame:
        """``event_id``, ``label`` and ``p1``, the mean share of class 1 over the trees.

        Rows travel in blocks: each tree gets the predictors of a block's rows, and returns their votes to the block.
        """
        predictors = self.predictors
        kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _larger(batches):
                whole = pa.array([0, batch.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(whole, batch.column("event_id")), pa.ListArray.from_arrays(whole, batch.column(label)),
                     pa.array([_matrix(batch, predictors).tobytes()]), pa.array([_lists(batch, "leaves").astype(np.int32).tobytes()])],
                    ["event_id", label, "x", "leaves"])

        def dealt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for block, x, leaves in zip(frame["block"], frame["x"], frame["leaves"], strict=True):
                    x = np.frombuffer(x).reshape(len(predictors), -1)
                    for tree, leaf in enumerate(np.frombuffer(leaves, np.int32).reshape(-1, x.shape[1])):
                        yield pd.DataFrame([(tree, at, block, part.astype(np.int32).tobytes(), x[:, part].tobytes())
                                            for at, part in _by_leaf(leaf, np.arange(len(leaf)))], columns=["tree", "leaf", "block", "at", "x"])

        def vote(trees: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
            # A leaf of which no row was drawn has no vote.
            if not len(trees):
                return frame[["block", "at"]].iloc[:0].assign(votes=None)
            parts = [np.asarray(trees[c].iloc[0]) for c in ("predictor", "threshold", "child", "share")]
            votes = [np.round(shares(np.frombuffer(x).reshape(len(predictors), -1).T, *parts) / VOTE).astype(np.int64).tobytes() for x in frame["x"]]
            return frame[["block", "at"]].assign(votes=votes)

        def counted(block: pd.DataFrame, votes: pd.DataFrame) -> pd.DataFrame:
            out = pd.DataFrame({c: pd.Series(list(block[c].iloc[0]), dtype=object) for c in ("event_id", label)})
            total, n = np.zeros(len(out), np.int64), np.zeros(len(out), np.int64)
            for at, found in zip(votes["at"], votes["votes"], strict=True):
                at = np.frombuffer(at, np.int32)
                total[at] += np.frombuffer(found, np.int64)
                n[at] += 1
            return out.assign(total=total, n=n)

        # Stored, so that a repeated task finds the same rows in a block.
        blocks = write_table(self._at_leaves(rows, "event_id", label).mapInArrow(
            packed, f"event_id array<{kinds['event_id']}>, {label} array<{kinds[label]}>, x binary, leaves binary")
            .withColumn("block", F.monotonically_increasing_id()), "forest_blocks")
        at = blocks.select("block", "x", "leaves").mapInPandas(dealt, "tree int, leaf int, block long, at binary, x binary")
        votes = self.trees.groupBy("tree", "leaf").cogroup(at.groupBy("tree", "leaf")).applyInPandas(vote, "block long, at binary, votes binary")
        sums = blocks.select("block", "event_id", label).groupBy("block").cogroup(votes.groupBy("block")).applyInPandas(
            counted, f"event_id {kinds['event_id']}, {label} {kinds[label]}, total long, n long")
        return sums.groupBy("event_id", label).agg(F.coalesce(F.try_divide(F.sum("total") * VOTE, F.sum("n")), F.lit(0.5)).alias("p1"))

    def save(self, path: str) -> None:
        self.top.write().overwrite().save(os.path.join(path, "top"))
        write_table(self.trees, "forest", os.path.join(path, "trees"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> ForestModel:
        top = PipelineModel.load(os.path.join(path, "top"))
        return ForestModel(top, spark.read.parquet(os.path.join(path, "trees")), top.stages[-2].getInputCols())


def fit_forest(rows: DataFrame, stages: list, forest: RandomForestClassifier) -> ForestModel:
    """Fit ``forest`` on ``rows`` after ``stages``, the last of which assembles the predictors."""
    predictors, seed, depth = stages[-1].getInputCols(), forest.getSeed(), forest.getMaxDepth()
    label, tried = forest.getLabelCol(), math.ceil(math.sqrt(len(predictors)))
    top_depth = min(depth, max(0, math.ceil(math.log2(max(1, rows.count()) / ROWS_PER_GROUP))))
    top = Pipeline(stages=[*stages, forest.copy({forest.maxDepth: top_depth, forest.leafCol: "leaf"})]).fit(rows)
    model = ForestModel(top, None, predictors)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows drawn for each tree, by leaf."""
        for batch in _larger(batches):
            x, ones = _matrix(batch, predictors), batch.column(label).to_numpy(zero_copy_only=False).astype(np.float64)
            for tree, (leaf, hashed) in enumerate(zip(_lists(batch, "leaves"), _lists(batch, "hashes"), strict=True)):
                drawn = np.searchsorted(DRAWS, np.mod(hashed, 2 ** 53) / 2.0 ** 53, side="right")
                found = [(tree, at, np.vstack([x[:, part], ones[part], drawn[part]]).tobytes()) for at, part in _by_leaf(leaf, np.flatnonzero(drawn))]
                if found:
                    tree_ids, leaves, rows_of = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(tree_ids, pa.int32()), pa.array(leaves, pa.int32()), pa.array(rows_of, pa.binary())], ["tree", "leaf", "rows"])

    def rest(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([seed, *map(int, key)])
        *x, ones, drawn = _joined(frame["rows"], len(predictors) + 2)
        parts = grow(np.stack(x).T, ones, drawn, depth - top_depth, tried, rng)
        return pd.DataFrame([[*map(int, key), *parts]], columns=["tree", "leaf", "predictor", "threshold", "child", "share"])

    hashes = F.array(*[F.xxhash64(F.lit(seed), "event_id", F.lit(tree)) for tree in range(forest.getNumTrees())]).alias("hashes")
    at = model._at_leaves(rows, label, hashes).mapInArrow(dealt, "tree int, leaf int, rows binary")
    # Growing takes much longer than its input's size suggests, so it is spread over a fixed number of tasks.
    grouped = at.repartition(forest.getNumTrees() * (top_depth + 1), "tree", "leaf").groupBy("tree", "leaf")
    model.trees = write_table(grouped.applyInPandas(rest, TREES_SCHEMA), "forest")
    return model
