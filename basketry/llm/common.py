"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but space, tab, newline, vertical tab, form feed and carriage return.
WORD_PATTERN = "[^\x20\x09-\x0D]+"


# Rows of a text table that Python workers receive at a time, and about how many bytes of them.
TEXTS_PER_BATCH = 1000
BYTES_PER_BATCH = "2m"
# Bytes of rows that a task gathers before it writes them to a Parquet file.
BYTES_PER_ROW_GROUP = 16 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(table: DataFrame) -> None:
    """Lower the session's batch sizes, so that readers, workers and writers hold few texts at once, however long these are."""
    conf = table.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= TEXTS_PER_BATCH:
        conf.set(BATCH_SETTING, str(TEXTS_PER_BATCH))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    conf.set("parquet.block.size", str(BYTES_PER_ROW_GROUP))
    conf.set("spark.sql.parquet.columnarReaderBatchSize", str(TEXTS_PER_BATCH))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    bound_batches(table)
    return table


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def scratch_name(stem: str) -> str:
    """A column name that no input column has."""
    return f"_{stem}_{uuid.uuid4().hex[:8]}"


def hashed_share(share: Column, *keys: Column) -> Column:
    """True for about ``share`` of the rows, chosen by a hash of ``keys``, so that retries choose alike."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) < share * F.lit(float(1 << 30))
