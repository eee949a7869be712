"""A keyed result table kept current by streaming micro-batches, on plain Parquet.

Every micro-batch writes the rows whose values changed to its own folder
``batch_id=<n>``, replacing that folder if the batch runs again after a
restart, so a re-executed batch never doubles anything. The current table is
the latest row per key across all batch folders (merge on read), one grouped
aggregation over the recorded changes. ``compact`` folds the batches up to a
point into a snapshot, after which reads start from the snapshot; the snapshot
becomes visible only once it is completely written.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETED = "_deleted"


class ChangelogTable:
    def __init__(self, path: str, keys: list[str], schema: T.StructType):
        self.path = path
        self.keys = keys
        self.schema = schema

    def write_batch(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Record the changed rows of one micro-batch (a ``_deleted`` column marks removals).

        Returns the recorded rows as stored. Steps that go on from these read files, where ``changes`` would run the batch again.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        cols = [f.name for f in self.schema.fields]
        path = os.path.join(self.path, f"batch_id={batch_id}")
        changes.select(*cols, DELETED).write.mode("overwrite").parquet(path)
        return changes.sparkSession.read.schema(self.schema).parquet(path)

    def _latest_compaction(self, spark: SparkSession, before_batch: int | None) -> int | None:
        try:
            marks = spark.read.schema("through long").parquet(os.path.join(self.path, "compactions"))
        except AnalysisException:
            return None
        if before_batch is not None:
            marks = marks.where(F.col("through") < before_batch)
        return marks.agg(F.max("through")).first()[0]

    def _history(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame | None:
        full = T.StructType([*self.schema.fields, T.StructField(DELETED, T.BooleanType()),
                             T.StructField("batch_id", T.LongType())])
        try:
            batches = spark.read.schema(full).option("basePath", self.path).parquet(
                os.path.join(self.path, "batch_id=*"))
        except AnalysisException:
            # No batch has been recorded yet.
            return None
        through = self._latest_compaction(spark, before_batch)
        if through is None:
            return batches
        cols = [f.name for f in self.schema.fields]
        snapshot = (spark.read.schema(self.schema).parquet(os.path.join(self.path, "snapshot", f"through={through}"))
                    .select(*cols, F.lit(False).alias(DELETED), F.lit(through).cast("long").alias("batch_id")))
        return snapshot.unionByName(batches.where(F.col("batch_id") > through))

    def compact(self, spark: SparkSession, through_batch: int) -> None:
        """Write the state as of ``through_batch`` as a snapshot and mark it usable."""
        snapshot = self.current(spark, before_batch=through_batch + 1)
        snapshot.write.mode("overwrite").parquet(os.path.join(self.path, "snapshot", f"through={through_batch}"))
        spark.createDataFrame([(through_batch,)], "through long").write.mode("append").parquet(
            os.path.join(self.path, "compactions"))

    def current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The latest row per key (optionally only from batches before ``before_batch``)."""
        history = self._history(spark, before_batch)
        cols = [f.name for f in self.schema.fields]
        if history is None:
            return spark.createDataFrame([], self.schema)
        if before_batch is not None:
            history = history.where(F.col("batch_id") < before_batch)
        # Column by column, since Spark sorts all rows to aggregate structs.
        latest = history.groupBy(*self.keys).agg(*[
            F.max_by(c, "batch_id").alias(c) for c in [*cols, DELETED] if c not in self.keys])
        return latest.where(~F.col(DELETED)).select(*self.keys, *[c for c in cols if c not in self.keys])
