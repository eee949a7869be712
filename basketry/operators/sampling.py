"""Exact-size, seeded sampling, splitting and fold assignment.

Rows are ordered by a seeded 64-bit hash of their key (ties broken by the key
itself), which makes every draw independent of partitioning and input order.
Exact sizes come from distributed ranks (``operators.ranking``), not from
Bernoulli sampling, whose sizes vary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import row_ranks


def seeded_hash(seed: int, key: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def balanced_sample(df: DataFrame, label: str, key: str, seed: int, n: int | None = None) -> DataFrame:
    """Exactly ``n`` rows of each label value, without replacement.

    ``n`` defaults to the smallest class. Asking for more rows than a class
    holds fails the job instead of repeating rows.
    """
    ranked = row_ranks(df.withColumn("_h", seeded_hash(seed, key)), [label], "_h", [key])
    classes = df.groupBy(label).agg(F.count("*").alias("_size"))
    target = classes.agg(F.min("_size").alias("_smallest"), F.count("*").alias("_classes"))
    smallest = F.when(F.col("_classes") < 2, F.lit(0)).otherwise(F.col("_smallest"))
    want = F.lit(n).cast("long") if n is not None else smallest
    checked = ranked.crossJoin(F.broadcast(target)).withColumn(
        "_want", F.when(want > F.col("n"), F.raise_error(
            F.concat(F.lit("balanced sample needs more rows than class holds: "), F.col("n").cast("string"))))
        .otherwise(want))
    return checked.where(F.col("rank") <= F.col("_want")).select(*df.columns)


def train_test_split(df: DataFrame, key: str, seed: int, train_fraction: float = 0.75,
                     folds: int = 0) -> DataFrame:
    """Add ``split`` (train for exactly floor(fraction x n) rows) and, with ``folds``, ``fold``.

    Training rows are the lowest-ranked by the seeded hash. Folds deal the
    training rows round-robin in the same order, so each fold holds n/k rows
    (plus or minus one) and is unrelated to the label.
    """
    ranked = row_ranks(df.withColumn("_h", seeded_hash(seed, key)), [], "_h", [key])
    cut = F.floor(F.col("n") * F.lit(train_fraction))
    is_train = F.col("rank") <= cut
    out = ranked.withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test")))
    if folds:
        out = out.withColumn("fold", F.when(is_train, F.pmod(F.col("rank") - 1, F.lit(folds)).cast("int")))
    return out.drop("_h", "rank", "n")


def shuffle_rows(df: DataFrame, key: str, seed: int) -> DataFrame:
    """A reproducible random permutation: rows sorted by a seeded hash of ``key``."""
    return df.orderBy(seeded_hash(seed, key), F.col(key))
