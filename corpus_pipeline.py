"""From raw documents to packed training sequences, in five stages.

    documents -> recognisable language -> one of each near-duplicate group -> no benchmark items -> secrets masked -> sequences

Every stage takes the session, the documents that its predecessor kept and the data folder (for the benchmark table),
and returns documents with the same columns; the last returns the place of every piece of text in its sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import read_table, scratch_name
from basketry.llm.decontamination import without_leaks
from basketry.llm.jaccard_join import near_duplicate_groups
from basketry.llm.language import UNDETERMINED, train_language_model, with_language
from basketry.llm.packing import packed_documents
from basketry.llm.secret_scan import redact_secrets
from basketry.sources.sinks import write_table

# Below this probability, no language is likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5


def keep_recognised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language stands out."""
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang, score = scratch_name("lang"), scratch_name("score")
    found = with_language(docs, model, lang, score)
    return found.where((F.col(lang) != UNDETERMINED) & (F.col(score) >= LEAST_LANGUAGE_SCORE)).drop(lang, score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of each id."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    text = scratch_name("text")
    return (docs.join(copies, "doc_id", "left_anti").withColumn(text, F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
            .dropDuplicates(["doc_id", text]).select(docs.columns))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, encoded ones included."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence."""
    return packed_documents(docs)


STAGES = [
    ("language", keep_recognised),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_items),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
