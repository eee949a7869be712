"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weighted counts of hashed character 1- to 3-grams. The regression is trained online with
follow-the-regularised-leader (FTRL-proximal) under an elastic-net penalty, which leaves most weights at exactly
zero; a temperature fitted on texts kept out of training then calibrates the probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import bound_batches, hashed_share, id_fold, read_table, scratch_name

UNDETERMINED = "und"
BUCKETS = 1 << 15
# Term frequencies are in percent of a text's n-grams, which keeps the penalties on a readable scale.
PERCENT = 100.0


@dataclass
class LanguageModel:
    """Weights per hashed n-gram and language, already multiplied by the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str, letters: np.ndarray) -> np.ndarray | None:
    """Hashed 1- to 3-grams of the lower-cased text, any run of non-letters read as one space; None without letters."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters[codes]
    if not is_letter.any():
        return None
    codes = np.where(is_letter, codes, 32)[np.concatenate(([True], is_letter[1:] | is_letter[:-1]))]
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (codes[1:] * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D)
    three = (two[:-1] ^ (codes[2:] * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
    return np.concatenate((one, two, three)) >> np.uint32(17)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of ``texts`` each n-gram bucket occurs, and the number of texts that have letters."""

    def count(frames):
        letters, totals, texts_seen = letter_table(), np.zeros(BUCKETS, np.int64), 0
        seen = np.zeros(BUCKETS, bool)
        for frame in frames:
            for text in frame["text"]:
                grams = ngrams(text, letters)
                if grams is not None:
                    seen[grams] = True
                    totals += seen
                    seen[grams] = False
                    texts_seen += 1
        found = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": np.append(found, -1), "n": np.append(totals[found], texts_seen)})

    rows = (texts.select("text").where("text is not null").mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS, np.int64)
    of_buckets = rows["bucket"] >= 0
    counts[rows["bucket"][of_buckets]] = rows["n"][of_buckets]
    return counts, int(rows["n"][~of_buckets].sum())


def ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4, alpha: float = 0.3,
         beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """FTRL-proximal over (features, values, class) examples; returns weights of shape (BUCKETS + 1, classes).

    The last row is the bias, which is not penalised.
    """
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))
    lasso = np.full((BUCKETS + 1, 1), l1)
    lasso[-1] = 0

    def weights(at):
        over = np.abs(z[at]) - lasso[at]
        return np.where(over > 0, -np.sign(z[at]) * over / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, values, label = examples[i]
            w = weights(at)
            logits = values @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            g = np.outer(values, p)
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None))


def train_language_model(labelled: DataFrame, texts_per_language: int = 2000, shards: int = 4) -> LanguageModel:
    """Fit a model on ``labelled`` (``doc_id``, ``text``, ``lang``).

    Document frequencies count every labelled text. The regression itself is fitted on about ``texts_per_language``
    texts of each language, chosen by a hash; ``shards`` tasks train on disjoint parts and their weights are
    averaged. A tenth of those texts is kept out to fit the temperature. Rows with null text or language, and texts
    without letters, teach nothing. Without any usable row the model has no languages.
    """
    bound_batches(labelled)
    usable = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    counts, total = document_frequencies(usable)
    idf = np.log((1 + total) / (1 + counts)) + 0.1
    classes = {lang: k for k, lang in enumerate(languages)}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    sample = (usable.where(hashed_share(share[F.col("lang")], F.col("doc_id"), F.lit("sample")))
              .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        letters, examples = letter_table(), []
        for text, lang in frame.sort_values(["doc_id", "text"])[["text", "lang"]].itertuples(index=False):
            grams = ngrams(text, letters)
            if grams is not None:
                at, n = np.unique(grams, return_counts=True)
                values = PERCENT * n / len(grams) * idf[at]
                examples.append((np.append(at, BUCKETS), np.append(values, 1.0), classes[lang]))
        return pd.DataFrame({"n": [len(examples)], "w": [ftrl(examples, len(classes)).tobytes()]})

    fitted = (sample.where("part > 0").groupBy((F.col("part") % shards).alias("shard"))
              .applyInPandas(fit, "n long, w binary").where("n > 0").collect())
    mixed = np.zeros((BUCKETS + 1, len(languages)))
    for row in fitted:
        mixed += np.frombuffer(row["w"]).reshape(mixed.shape) * row["n"] / sum(r["n"] for r in fitted)
    model = LanguageModel(languages, PERCENT * idf[:, None] * mixed[:-1], mixed[-1], 1.0)
    kept_out = sample.where("part = 0").select("lang", _logits(model)("text").alias("logits")).where("logits is not null")
    model.temperature = best_temperature([(r["logits"], classes[r["lang"]]) for r in kept_out.collect()])
    return model


def best_temperature(scored: list[tuple[list[float], int]]) -> float:
    """The divisor of the logits, from 0.05 to 20, under which the true classes are likeliest; 1 without examples."""
    if not scored:
        return 1.0
    logits, labels = np.array([x for x, _ in scored]), np.array([y for _, y in scored])

    def loss(t: float) -> float:
        scaled = logits / t
        top = scaled.max(1)
        return float(np.mean(np.log(np.exp(scaled - top[:, None]).sum(1)) + top - scaled[np.arange(len(labels)), labels]))

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def _logits(model: LanguageModel):
    weights, bias, letters = model.weights, model.bias, letter_table()

    @F.pandas_udf("array<double>")
    def logits(texts: pd.Series) -> pd.Series:
        def score(text):
            grams = None if text is None else ngrams(text, letters)
            if grams is None:
                return None
            # Long texts repeat their n-grams, so counting these takes less time, and memory that doesn't grow with the text.
            total = weights.take(grams, 0).sum(0) if len(grams) < BUCKETS else np.bincount(grams, minlength=BUCKETS) @ weights
            return total / len(grams) + bias

        return texts.map(score)

    return logits


def with_language(texts: DataFrame, model: LanguageModel, lang: str, score: str) -> DataFrame:
    """``texts`` with the likeliest language of ``text`` and its calibrated probability, in columns of these names.

    Null texts and texts without a letter are ``und`` with probability 0, and so is every text if the model knows no
    language. Equally likely languages resolve to the alphabetically first.
    """
    if not model.languages:
        return texts.withColumns({lang: F.lit(UNDETERMINED), score: F.lit(0.0)})
    languages, temperature, logits = model.languages, model.temperature, _logits(model).func

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = []
        for x in logits(texts):
            if x is None:
                found.append((UNDETERMINED, 0.0))
            else:
                p = np.exp((x - x.max()) / temperature)
                found.append((languages[int(p.argmax())], float(p.max() / p.sum())))
        return pd.DataFrame(found, columns=["lang", "score"])

    both = scratch_name("language")
    found = texts.withColumn(both, identify.asNondeterministic()("text"))
    return found.withColumns({lang: F.col(both)["lang"], score: F.col(both)["score"]}).drop(both)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` in place of any columns so named."""
    return with_language(documents, model, "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside fold 2 of 4."""
    documents = read_table(spark, data_dir, "documents")
    fold = id_fold(F.col("doc_id"), 4)
    model = train_language_model(documents.where(fold != 2))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
