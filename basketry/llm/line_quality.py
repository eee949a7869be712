"""Line-first cleaning: rules judge lines, and a document is judged by what they leave of it.

Each line must read like text: hold the end of a sentence, not be a row of menu entries, not be a notice that sites repeat, and
not be littered with symbols. Lines that fail are removed. A document that loses too much of its text that way was mostly
page furniture and is rejected; one that loses little is kept, cleaned. Plain counts of size and repetition come first.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from basketry.llm.common import bound_batches, read_table

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words
MOST_LOST = 0.5  # of the characters in words
MOST_SYMBOLS_PER_WORD = 0.2

# A sentence's end, perhaps followed by closing quotes or brackets.
SENTENCE_END = re.compile(r"""[.!?…:;。！？؟।]["'”’»)\]]*\s*$""")
SENTENCE_BREAK = re.compile(r"""\w[.!?…。！？]["'”’»)\]]*\s+\w""")
MENU_GAP = re.compile(r"\s[|›»>•·/]\s")
# Notices that sites put on every page.
NOTICES = re.compile(
    r"\ball rights reserved\b|\blicensed under\b|\breleased under the\b|\bis licensed\b|\bterms of (?:use|service)\b|\bprivacy policy\b"
    r"|\bcookies?\b.*\b(?:accept|consent|settings)\b|\benable javascript\b|\bsign up\b.*\bnewsletter\b|^\s*(?:©|\(c\)|copyright\b)", re.I)

REPORT = StructType([*[StructField(x, LongType()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines_removed")],
                     StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("clean_text", StringType())])


def line_fault(line: str) -> str | None:
    """Which rule a non-blank line breaks: menu, notice, symbols or punctuation; None if it reads like text."""
    words = line.count(" ") + 1
    if len(MENU_GAP.findall(line)) >= max(2, 0.25 * words):
        return "menu"
    if len(line) < 300 and NOTICES.search(line):
        return "notice"
    if sum(map(line.count, SYMBOLS)) > MOST_SYMBOLS_PER_WORD * words:
        return "symbols"
    return None if SENTENCE_END.search(line) or SENTENCE_BREAK.search(line) else "punctuation"


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a three-word window that occurs at least twice."""
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    if len(windows) == max(0, len(words) - 2):
        return 0
    covered, until = 0, 0
    for i, window in enumerate(zip(words, words[1:], words[2:], strict=False)):
        if windows[window] > 1:
            covered += i + 3 - max(i, until)
            until = i + 3
    return covered


def review(text: str | None) -> tuple:
    """The fields of REPORT for one text; a null text is an empty one, and empty texts fail."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    chars = len(text) - sum(map(text.count, BLANKS))
    seen, duplicates, removed, lost, kept_lines = set(), 0, 0, 0, []
    for line in text.split("\n"):
        if not line.strip(BLANKS):
            kept_lines.append(line)
            continue
        duplicates += line in seen
        seen.add(line)
        if line_fault(line):
            removed += 1
            lost += len(line) - sum(map(line.count, BLANKS))
        else:
            kept_lines.append(line)
    repeats = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeats > MOST_REPEATED * len(words)
    return (len(words), chars, sum(map(text.count, SYMBOLS)), duplicates, repeats, removed, failed,
            not failed and lost <= MOST_LOST * chars, "\n".join(kept_lines))


@F.pandas_udf(REPORT)
def line_report(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([review(t) for t in texts], columns=REPORT.fieldNames())


def clean_lines(documents: DataFrame) -> DataFrame:
    """The documents that are kept, with failing lines removed from ``text``; other columns stay as they are."""
    bound_batches(documents)
    report = documents.select(*[F.col(c) for c in documents.columns], line_report.asNondeterministic()("text").alias("_line_report"))
    return report.where("_line_report.kept").withColumn("text", F.col("_line_report.clean_text")).drop("_line_report")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    report = read_table(spark, data_dir, "documents").select("doc_id", line_report.asNondeterministic()("text").alias("r"))
    return report.select("doc_id", *[f"r.{x}" for x in REPORT.fieldNames() if x != "clean_text"])
