"""Rule-based quality filter: one table of thresholds compiled into built-in column expressions.

Every measure is a built-in Spark expression, so the filter is a single pass over the documents
without a shuffle or a user function, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.text import BLANKS, blank_separated_words
from txnflow.sources.tables import read_table

REPEAT_WINDOW = 8

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "with",
    "de", "la", "le", "et", "les", "des", "une", "que",
    "el", "los", "en", "un", "con", "no", "se", "del",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "ein",
)


class Rule(NamedTuple):
    """A document passes when ``measure`` (SQL over the measures) lies within the limits, ends included."""

    name: str
    measure: str
    low: float | None
    high: float | None


# Rejection of texts too short to judge or mostly made of repeated passages.
BASE_RULES = (
    Rule("length", "n_words", 20, None),
    Rule("repeated_words", "100 * n_repeat_words - 30 * n_words", None, 0),
)

RULES = (
    Rule("mean_word_length", "word_chars / n_words", 2, 15),
    Rule("symbols_per_word", "n_symbols / n_words", None, 0.5),
    Rule("stop_words", "n_stop_words / n_words", 0.005, None),
    Rule("duplicate_lines", "n_dup_lines / n_lines", None, 0.5),
)


def passes(rules: Sequence[Rule]) -> Column:
    """One boolean expression that holds when every rule of the table does."""
    checks = [F.lit(True)]
    for rule in rules:
        value = F.expr(rule.measure)
        checks += [value >= rule.low] if rule.low is not None else []
        checks += [value <= rule.high] if rule.high is not None else []
    whole = checks[0]
    for check in checks[1:]:
        whole = whole & check
    return whole


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the input row as a struct, so no column name can clash) and its measures.

    ``n_repeat_words`` counts the words covered by windows of eight words that occur twice or more
    in the text. Window hashes are sorted with their positions, so equal windows are neighbours and
    long repetitive texts cost n log n; texts whose windows all differ skip the sort.
    """
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    split = docs.select(F.struct("*").alias("row")).select(
        "row",
        blank_separated_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        "row",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.when(
            F.size("words") > REPEAT_WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.size("words") - (REPEAT_WINDOW - 1)),
                lambda i: F.xxhash64(F.slice("words", i, REPEAT_WINDOW)),
            ),
        ).alias("windows"),
    )
    ordered = counted.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda x, j: F.coalesce(F.get("windows", j)["h"] == x["h"], F.lit(False))
    starts = ordered.withColumn(
        "windows",
        F.array_sort(
            F.transform(F.filter("windows", lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])
        ),
    )
    covered = F.aggregate(
        F.transform(
            "windows",
            lambda p, j: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get("windows", j + 1) - p, F.lit(REPEAT_WINDOW))),
        ),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("windows")


def judge(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The measures of every row with ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the length rule. Repeated rows are judged alike,
    each on its own; an empty table gives an empty result.
    """
    judged = measure(docs, text_col).withColumn("base_failed", ~passes(BASE_RULES))
    return judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(rules)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the keep-or-reject decision for every document."""
    return judge(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
