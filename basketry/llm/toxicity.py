"""Toxicity of documents, learned from document labels and located in sentences.

Labels say which documents are toxic, not which sentences. Each sentence therefore gets its own logistic score, and a
document counts as toxic if any of its sentences is: the sentence scores are combined by noisy-or,
``1 - (1 - p1)(1 - p2)...``, and the sentence model is fitted to make that agree with the labels (multiple-instance
learning). Afterwards the sentence scores point at the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from basketry.llm.common import bound_batches, hashed_share, id_fold, read_table

TOXIC_FROM = 0.7
SENTENCE = re.compile(r"[^.!?\n]+")
TOKEN = re.compile(r"\w+")


@dataclass
class ToxicityModel:
    """Weights of the words that matter, and the score of a sentence without any of them."""

    weights: dict[str, float]
    bias: float


def sentence_words(text: str) -> list[set[str]]:
    return [words for s in SENTENCE.findall(text.lower()) if (words := set(TOKEN.findall(s)))]


def fit_sentences(texts: list[str], labels: np.ndarray, least_documents: int = 4, least_deviation: float = 3.5,
                  steps: int = 400, rate: float = 0.15, lasso: float = 3e-5) -> ToxicityModel:
    """Full-batch proximal Adam on the noisy-or likelihood.

    A noisy-or needs evidence for toxicity only. Of the words in at least ``least_documents`` texts, those are fitted that
    occur in more toxic texts than chance explains, by ``least_deviation`` standard deviations.
    """
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel({}, 30.0 if len(labels) and labels[0] else -30.0)
    rate_of_toxic = labels.mean()
    spread, toxic = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        words = set(TOKEN.findall(text.lower()))
        spread.update(words)
        if label:
            toxic.update(words)
    kept = sorted(w for w, k in toxic.items() if (n := spread[w]) >= least_documents
                  and k - n * rate_of_toxic >= least_deviation * (n * rate_of_toxic * (1 - rate_of_toxic)) ** 0.5)
    place = {w: i for i, w in enumerate(kept)}
    # Sentences without any of these words all have the same score, so only their number matters.
    word, of, owner, others = [], [], [], np.zeros(len(labels))
    for d, text in enumerate(texts):
        for found in sentence_words(text):
            if known := sorted(place[w] for w in found & place.keys()):
                word += known
                of += [len(owner)] * len(known)
                owner.append(d)
            else:
                others[d] += 1
    word, of, owner = np.array(word, int), np.array(of, int), np.array(owner, int)
    w, bias = np.zeros(len(kept)), -5.0
    m, v = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for t in range(1, steps + 1):
        a = np.bincount(of, w[word], len(owner)) + bias
        hazard = np.bincount(owner, np.logaddexp(0, a), len(labels)) + others * np.logaddexp(0, bias)
        # d loss / d hazard, where a document's score is 1 - exp(-hazard)
        slope = np.where(labels == 1, -1 / np.expm1(np.clip(hazard, 1e-9, 500)), 1.0) / len(labels)
        each = slope[owner] / (1 + np.exp(-a))
        g = np.append(np.bincount(word, each[of], len(kept)), each.sum() + slope @ others / (1 + np.exp(-bias)))
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        scale = rate / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-6)
        step = scale * m / (1 - 0.9 ** t)
        w = w - step[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - scale[:-1] * lasso, 0)
        bias -= step[-1]
    return ToxicityModel({kept[k]: float(w[k]) for k in np.flatnonzero(w)}, float(bias))


def train_toxicity_model(labelled: DataFrame, most_texts: int = 20_000) -> ToxicityModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``toxic``): all rows, or about ``most_texts`` chosen by a hash.

    The fit is one task's work over that bounded sample. Null texts or labels teach nothing; without labelled rows, or
    with only one class, every text gets that class (toxic-free by default).
    """
    bound_batches(labelled)
    usable = labelled.where("text is not null and toxic is not null").select("doc_id", "text", "toxic")
    share = min(1.0, most_texts / max(1, usable.count()))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "text"])
        model = fit_sentences(frame["text"].tolist(), frame["toxic"].to_numpy())
        return pd.DataFrame({"word": ["", *model.weights], "weight": [model.bias, *model.weights.values()]})

    rows = (usable.where(hashed_share(F.lit(share), F.col("doc_id"), F.lit("toxicity"))).groupBy()
            .applyInPandas(fit, "word string, weight double").collect())
    weights = {r["word"]: r["weight"] for r in rows}
    return ToxicityModel(weights, weights.pop("", -30.0))


def toxicity_of(model: ToxicityModel):
    """A column function from texts to (score, offending sentences as start, end and score), worst sentences included.

    Null and wordless texts score 0 and have no offending sentence.
    """
    weights, bias = model.weights, model.bias
    spans = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType())]))
    base = float(np.logaddexp(0, bias))

    @F.pandas_udf(StructType([StructField("score", DoubleType()), StructField("sentences", spans)]))
    def score(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            hazard, found = 0.0, []
            for s in SENTENCE.finditer(text or ""):
                words = set(TOKEN.findall(s[0].lower()))
                if words:
                    known = words & weights.keys()
                    a = bias + sum(weights[w] for w in sorted(known))
                    hazard += float(np.logaddexp(0, a)) if known else base
                    if a >= 0:
                        found.append({"start": s.start(), "end": s.end(), "score": float(1 / (1 + np.exp(-a)))})
            out.append((-float(np.expm1(-hazard)), found))
        return pd.DataFrame(out, columns=["score", "sentences"])

    return score.asNondeterministic()


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 1 of 3."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    fold = id_fold(F.col("doc_id"), 3)
    model = train_toxicity_model(documents.where(fold != 1).join(labels, "doc_id"))
    found = documents.select("doc_id", toxicity_of(model)("text").alias("found"))
    return found.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "found.score",
                        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                        F.col("found.sentences").alias("offending"))
