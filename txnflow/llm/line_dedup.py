"""Removal of passages that repeat across a corpus, found by windows of three consecutive lines.

Only two hashes and a position per window are shuffled to find repeats; texts move once, in the
join that brings each document its covered lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.text import BLANKS, text_key
from txnflow.sources.tables import read_table

WINDOW_LINES = 3


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, key, starts``: where in each document later occurrences of a repeated window start.

    The first occurrence, by id and then by position, is left out. Windows are compared by 128 bits
    of hash. Windows without a word never count as repeats.
    """
    lines = docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.split(text_col, "\n").alias("lines")
    ).where(F.size("lines") >= WINDOW_LINES)
    windows = lines.select(
        "id",
        "key",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.size("lines") - (WINDOW_LINES - 1)),
                lambda i: F.array_join(F.slice("lines", i, WINDOW_LINES), "\n"),
            )
        ).alias("start", "window"),
    ).where(F.btrim("window", F.lit(BLANKS)) != "")
    hashed = windows.select(
        F.xxhash64("window").alias("h1"), F.xxhash64(F.lit(1), "window").alias("h2"), "id", "key", "start"
    )
    firsts = (
        hashed.groupBy("h1", "h2")
        .agg(F.min(F.struct("id", "key", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    later = hashed.join(firsts, ["h1", "h2"]).where(~F.struct("id", "key", "start").eqNullSafe(F.col("first")))
    return later.groupBy("id", "key").agg(F.collect_set("start").alias("starts"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (the input row as a struct), ``n_lines``, ``n_removed`` and ``kept_text``.

    A line goes when any later occurrence of a repeated window covers it; windows are judged on the
    input. Texts of fewer than three lines have no window and stay whole, as do null texts (no
    lines, null ``kept_text``). Rows equal in id and text are one document given twice and are
    treated alike. A text that loses every line becomes empty.
    """
    found = repeated_windows(docs, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(
        found, F.col(f"row.{id_col}").eqNullSafe(F.col("id")) & (text_key(F.col(f"row.{text_col}")) == F.col("key")), "left"
    )
    covered = joined.select(
        "row",
        F.split(f"row.{text_col}", "\n").alias("lines"),
        F.array_distinct(
            F.flatten(F.transform("starts", lambda s: F.sequence(s, s + (WINDOW_LINES - 1))))
        ).alias("covered"),
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    return covered.select(
        "row",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("covered"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("covered").isNull(), F.col(f"row.{text_col}"))
        .otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
        .alias("kept_text"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages of three or more lines that occur earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))
