"""Column expressions that several text jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def blank_separated_words(text: Column) -> Column:
    """The words of ``text`` in order, split at ASCII white space only; null gives no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def plain_words(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z (and no others) in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def text_key(text: Column) -> Column:
    """A hash that tells rows sharing an id apart by their text; never null."""
    return F.xxhash64(text)


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)`` for columns that cost much to compute.

    The optimizer moves a plain filter below the projections it reads from and repeats their
    expressions in it, which for long chains grows out of hand. It does not move one past a row number.
    """
    numbered = df.withColumn("row_number_", F.monotonically_increasing_id())
    return numbered.where(condition & (F.col("row_number_") >= 0)).drop("row_number_")
