"""Finding benchmark items inside training documents.

An item counts as leaked when a document contains at least 75 % of its five-word shingles. The search is by MinHash,
with a signature as long as the item's size class asks for: of an item with ``n`` shingles, a document that contains
75 % lacks at most ``n / 4``, so it holds one of the ``n / 4 + 1`` shingles with the smallest hashes. Looking these up
finds every leak, however long the document; the few candidates are then checked on whole texts. All of it is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import WORD_PATTERN, read_table
from basketry.sources.sinks import write_table

SHARE = (3, 4)
# Tables with at most this many rows of two or three numbers are sent to all executors (a few dozen MB at most).
BROADCAST_ROWS = 500_000
GAPS = WORD_PATTERN.replace("[^", "[")


def shingle_array(text: Column) -> Column:
    """Hashes of the five-word shingles of ``text`` in lower case; shorter texts are one shingle, empty ones have none."""
    words = F.filter(F.split(F.lower(text), GAPS), lambda w: w != "")

    def hashed(words: Column) -> Column:
        size = F.size(words)
        five = F.transform(F.sequence(F.lit(0), size - 5), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(5)]))
        return F.when(size >= 5, five).when(size > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))

    # A one-element transform evaluates the word list once instead of at each of its uses.
    return F.flatten(F.transform(F.array(words), hashed))


def sized(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it is small enough, else as it is."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def leaked_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_item, containment)`` for each item that a document contains to 75 % or more.

    Null and empty texts contain nothing and are contained in nothing. Rows without an id are left out; rows that share
    an id are read as one document or one item. An item of fewer than five words only matches a text that is the same.
    """
    shingles = items.where("item_id is not null and text is not null").select(
        "item_id", F.explode(shingle_array(F.col("text"))).alias("h")).distinct()
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("n_item"), F.sort_array(F.collect_list("h")).alias("all"))
    sizes = write_table(sizes, "benchmark_shingles")
    # The smallest hashes of each item, as many as its size needs.
    signature = sizes.select("item_id", F.explode(F.slice("all", 1, F.floor(
        F.col("n_item") * (SHARE[1] - SHARE[0]) / SHARE[1]).cast("int") + 1)).alias("h"))
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    candidates = write_table(texts.select("doc_id", F.explode(shingle_array(F.col("text"))).alias("h"))
                             .join(sized(signature), "h").select("doc_id", "item_id").distinct(), "leak_candidates")
    suspects = texts.join(sized(candidates.select("doc_id").distinct()), "doc_id")
    every = sizes.select("item_id", "n_item", F.explode("all").alias("h"))
    shared = (suspects.select("doc_id", F.explode(F.array_distinct(shingle_array(F.col("text")))).alias("h"))
              .join(sized(every), "h").select("doc_id", "item_id", "n_item", "h").distinct()
              .groupBy("doc_id", "item_id", "n_item").agg(F.count("*").alias("n_shared")))
    return (shared.join(candidates, ["doc_id", "item_id"], "left_semi")
            .where(F.col("n_shared") * SHARE[1] >= F.col("n_item") * SHARE[0])
            .select("doc_id", "item_id", "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment")))


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item; rows without an id can't be matched and stay."""
    return documents.join(leaked_items(documents, items).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
