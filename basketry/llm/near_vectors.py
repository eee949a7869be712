"""Near-duplicate embeddings by cross-polytope hashing.

A hash rotates a vector at random and takes the axis that it then lies closest to. The rotation is three rounds of random
signs and a fast Hadamard transform. Vectors that agree on several hashes share a bucket; each vector also looks into the
buckets that it just missed. Pairs from the buckets count only if their cosine, computed from the vectors, is high enough.

Thousands of copies of one vector are never expanded into pairs. They form a cluster around one of them, and the angles to
that centre tell most pairs apart: where two angles add up to less than the largest one allowed, the two vectors are linked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketry.llm.common import read_table
from basketry.llm.components import connected_components
from basketry.sources.sinks import write_table

COSINE = 0.9
# By the number of hashes that make a bucket: how many tables of buckets find 98% of the pairs with cosine 0.9 in 64
# dimensions, and how many further buckets a vector looks into in each. Closer pairs are found more often.
TABLES = {1: (4, 1), 2: (6, 2), 3: (10, 3), 4: (20, 5), 5: (36, 7)}
# Unrelated vectors that a vector meets in its buckets, at most, before more hashes are used.
CHANCE_MEETINGS = 100
# Signs of 64 random directions differ in 9 places for a cosine of 0.9 and in 32 for unrelated vectors, give or take 4.
SKETCH_BITS = 64
MOST_DIFFERING_BITS = 21
# The largest allowed angle is cut into so many rings around a cluster's centre.
RINGS = 64


def padded(size: int) -> int:
    """The length of a Hadamard transform for vectors of ``size`` components."""
    return 1 << max(1, size - 1).bit_length()


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """``vectors`` (one a row) after the pseudo-random rotation number ``seed``."""
    rows, size = vectors.shape
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, size)):
        vectors, half = vectors * signs, 1
        while half < size:
            pairs = vectors.reshape(rows, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, size)
            half *= 2
        vectors /= np.sqrt(size)
    return vectors


def unit_rows(vectors: list[np.ndarray]) -> np.ndarray:
    """Equally long ``vectors`` as rows of length one, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_codes(vectors: np.ndarray, table: int, hashes: int, further: int) -> np.ndarray:
    """A row for each of ``vectors``: the code of its bucket in ``table``, then those of the ``further`` nearest ones."""
    base = 2 * vectors.shape[1]
    own, change, loss = 0, [], []
    for k in range(hashes):
        turned = rotated(vectors, 1 + table * max(TABLES) + k)
        size = np.abs(turned)
        axes = np.argsort(-size, 1)[:, :3]
        length, code = np.take_along_axis(size, axes, 1), 2 * axes + (np.take_along_axis(turned, axes, 1) < 0)
        own = own + code[:, 0] * base ** k
        for other in range(1, axes.shape[1]):
            change.append((code[:, other] - code[:, 0]) * base ** k)
            loss.append((length[:, 0] - length[:, other]) ** 2)
    nearest = np.argsort(np.stack(loss, 1), 1)[:, :further]
    return own[:, None] + np.hstack([np.zeros((len(vectors), 1), np.int64), np.take_along_axis(np.stack(change, 1), nearest, 1)])


def bucket_rows(vectors: DataFrame, hashes: int) -> DataFrame:
    """``(key, vec_id, own, sketch)``: the buckets of each vector in all tables; ``own`` marks those that it lies in."""
    tables, further = TABLES[hashes]

    def keys(frames):
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                rows = np.zeros((len(part), padded(size)))
                rows[:, :size] = unit_rows(part["vector"].tolist())
                turns = [rotated(rows, -seed % (1 << 32)) for seed in range(1, 1 + -(-SKETCH_BITS // rows.shape[1]))]
                sketch = np.packbits(np.hstack(turns)[:, :SKETCH_BITS] > 0, axis=1).view(np.int64).ravel()
                for table in range(tables):
                    codes = bucket_codes(rows, table, hashes, further)
                    yield pd.DataFrame({
                        "key": (codes * tables + table).ravel(), "vec_id": np.repeat(part["vec_id"].to_numpy(), codes.shape[1]),
                        "own": np.tile(np.arange(codes.shape[1]) == 0, len(part)), "sketch": np.repeat(sketch, codes.shape[1])})

    return vectors.mapInPandas(keys, "key long, vec_id long, own boolean, sketch long")


@F.pandas_udf(DoubleType())
def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
    result = np.full(len(x), np.nan)
    sizes = x.map(len).to_numpy()
    sizes[sizes != y.map(len).to_numpy()] = -1
    for size in set(sizes.tolist()) - {-1}:
        at = np.flatnonzero(sizes == size)
        result[at] = np.einsum("ij,ij->i", unit_rows(x.iloc[at].tolist()), unit_rows(y.iloc[at].tolist()))
    return pd.Series(result)


def with_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``, ...) with their ``cosine``; NaN for vectors of different lengths."""
    return (pairs.join(vectors.select(F.col("vec_id").alias("a"), F.col("vector").alias("x")), "a")
            .join(vectors.select(F.col("vec_id").alias("b"), F.col("vector").alias("y")), "b")
            .withColumn("cosine", cosine("x", "y")).drop("x", "y"))


def linked(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are close enough."""
    return with_cosines(pairs, vectors).where(F.col("cosine").between(COSINE, 2)).select("a", "b")


def alike(x: Column, y: Column) -> Column:
    return F.bit_count(x.bitwiseXOR(y)) <= MOST_DIFFERING_BITS


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``(vec_id, vector)`` of all vectors that can have a cosine. Of rows that share an id, the least vector is taken."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    if rows.groupBy("vec_id").count().where("count > 1").isEmpty():
        return rows
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def hashes_needed(vectors: int, size: int) -> int:
    """The fewest hashes a bucket with which chance meetings stay few."""
    def meetings(hashes: int) -> float:
        tables, further = TABLES[hashes]
        return vectors * tables * (1 + 2 * further) / (2 * padded(size)) ** hashes

    return next((k for k in TABLES if meetings(k) <= CHANCE_MEETINGS), max(TABLES))


def clusters(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(vec_id, cluster, ring)``: vectors linked through the first vector of a bucket, and their distance from the centre.

    The vector with the smallest id names the cluster and is its centre. Vectors too far from it have no ring.
    """
    first = rows.where("own").groupBy("key").agg(F.min(F.struct("vec_id", "sketch")).alias("first"))
    pairs = rows.join(first, "key").where((F.col("vec_id") != F.col("first.vec_id")) & alike(F.col("sketch"), F.col("first.sketch")))
    pairs = pairs.select(F.least("vec_id", "first.vec_id").alias("a"), F.greatest("vec_id", "first.vec_id").alias("b")).distinct()
    groups = connected_components(write_table(linked(pairs, vectors), "vector_links"))
    members = groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(
        groups.select("component", "component").distinct())
    # Rounded outwards, so that rings never promise a link that isn't one.
    ring = F.ceil(F.acos(F.least("cosine", F.lit(1.0))) * (RINGS / np.arccos(COSINE)) + 1e-6).cast("int")
    return write_table(with_cosines(members, vectors).select(
        F.col("b").alias("vec_id"), F.col("a").alias("cluster"), F.when(ring <= RINGS, ring).alias("ring")), "vector_clusters")


def remaining_pairs(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``(a, b)``: alike vectors that share a bucket and whose rings don't link them.

    Of each bucket, the inner half of one cluster, the one with most such members there, is never paired with itself.
    """
    rows = rows.join(members, "vec_id", "left")
    inner = F.coalesce(F.col("ring") <= RINGS // 2, F.lit(False))
    most = rows.where(inner).groupBy("key", "cluster").count().groupBy("key").agg(
        F.max(F.struct("count", "cluster"))["cluster"].alias("most"))
    rows = write_table(rows.join(most, "key", "left").withColumn("quiet", F.coalesce(inner & (F.col("cluster") == F.col("most")), F.lit(False))), "vector_buckets")
    x, y = rows.where("not quiet").alias("x"), rows.alias("y")
    by_ring = F.coalesce((F.col("x.cluster") == F.col("y.cluster")) & (F.col("x.ring") + F.col("y.ring") <= RINGS), F.lit(False))
    return (x.join(y, "key").where((F.col("x.vec_id") != F.col("y.vec_id")) & F.expr("x.own or y.own") & ~by_ring)
            .where(alike(F.col("x.sketch"), F.col("y.sketch")))
            .select(F.least("x.vec_id", "y.vec_id").alias("a"), F.greatest("x.vec_id", "y.vec_id").alias("b")).distinct())


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    Vectors link if their cosine is COSINE or more; ``n_links`` counts a vector's links that were found. ``component_id`` is
    the smallest id that links lead to, and ``kept`` marks the vector of that id. Vectors that are null, empty or zero or
    hold null or non-finite components link with nothing, nor do those of different lengths. Rows without an id have a null
    component and are kept; rows that share one get the same result.
    """
    usable = usable_vectors(vectors, vec_id, vector)
    shape = usable.agg(F.count("*").alias("vectors"), F.max(F.size("vector")).alias("size")).first()
    rows = write_table(bucket_rows(usable, hashes_needed(shape["vectors"], shape["size"] or 1)), "vector_buckets")
    members = clusters(rows, usable)
    links = write_table(linked(write_table(remaining_pairs(rows, members), "vector_pairs"), usable), "vector_links")

    rings = members.where("ring is not null").groupBy("cluster", "ring").count().groupBy("cluster").agg(
        F.collect_list(F.struct("ring", "count")).alias("rings"))
    by_ring = members.join(rings, "cluster").select("vec_id", F.expr(
        f"aggregate(rings, 0L, (n, x) -> n + if(ring + x.ring <= {RINGS}, x.count, 0L)) - int(2 * ring <= {RINGS})").alias("n"))
    counts = (links.select(F.col("a").alias("vec_id"), F.lit(1).cast("long").alias("n")).unionAll(links.select("b", F.lit(1).cast("long")))
              .unionAll(by_ring.where("n > 0")).groupBy("vec_id").agg(F.sum("n").alias("n_links")))
    groups = connected_components(links.union(members.select("cluster", "vec_id"))).select(F.col("node").alias("vec_id"), "component")
    found = counts.join(groups, "vec_id", "full")
    ids = vectors.select(F.col(vec_id).cast("long").alias("vec_id"))
    component = F.coalesce("component", "vec_id")
    return ids.join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
