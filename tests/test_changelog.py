"""Changelog tables: latest row per key wins, deletions hide keys, re-run batches do not double."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.streaming.changelog import ChangelogTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def test_latest_row_per_key_and_idempotent_batches(spark):
    table = ChangelogTable(os.path.join(tempfile.mkdtemp(prefix="changelog-test-"), "t"), ["k"], SCHEMA)
    assert table.current(spark).count() == 0
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), 0)
    table.write_batch(spark.createDataFrame([("a", 5)], SCHEMA), 1)
    # Batch 1 runs again after a restart: same rows, same folder.
    table.write_batch(spark.createDataFrame([("a", 5)], SCHEMA), 1)
    assert sorted(tuple(r) for r in table.current(spark).collect()) == [("a", 5), ("b", 2)]
    assert sorted(tuple(r) for r in table.current(spark, before_batch=1).collect()) == [("a", 1), ("b", 2)]
    gone = spark.createDataFrame([("b", None)], SCHEMA).withColumn("_deleted", F.lit(True))
    table.write_batch(gone, 2)
    assert [tuple(r) for r in table.current(spark).collect()] == [("a", 5)]


def test_compaction_keeps_the_current_table(spark):
    table = ChangelogTable(os.path.join(tempfile.mkdtemp(prefix="changelog-test-"), "t"), ["k"], SCHEMA)
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], SCHEMA), 0)
    gone = spark.createDataFrame([("b", None)], SCHEMA).withColumn("_deleted", F.lit(True))
    table.write_batch(gone, 1)
    table.compact(spark, 1)
    table.write_batch(spark.createDataFrame([("c", 7), ("d", 4)], SCHEMA), 2)
    assert sorted(tuple(r) for r in table.current(spark).collect()) == [("a", 1), ("c", 7), ("d", 4)]
    assert sorted(tuple(r) for r in table.current(spark, before_batch=1).collect()) == [("a", 1), ("b", 2), ("c", 3)]
