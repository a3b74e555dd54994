"""Benchmark passages inside training documents, found with a positional index of their rarest words.

Every test phrase is looked up by the word of it that the corpus holds least often. Only postings of
those words are made, each with its place in the document, and a phrase is confirmed by lining the
words around a posting up with the phrase. All steps are built-in Spark expressions; the test
phrases are broadcast in blocks of a fixed number, so a larger benchmark means more passes over the
corpus and never a larger broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.text import plain_words, text_key
from txnflow.session import materialize
from txnflow.sources.tables import read_table

PHRASE_WORDS = 10
PHRASES_PER_BLOCK = 50_000


def benchmark_phrases(items: DataFrame, id_col: str = "item_id", text_col: str = "text", length: int = PHRASE_WORDS) -> DataFrame:
    """``phrase, items``: every run of ``length`` words of the items with the ids it comes from.

    An item of fewer words is one phrase; one without words gives none.
    """
    words = items.select(F.col(id_col).alias("item"), plain_words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(length))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.slice("words", i, size))
    return words.select("item", F.explode(runs).alias("phrase")).groupBy("phrase").agg(F.collect_set("item").alias("items"))


def _with_rarest_word(phrases: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add ``word`` and ``offset``: each phrase's rarest word in the corpus and its place in the phrase.

    Phrases with a word that the corpus lacks cannot occur and are left out.
    """
    places = phrases.select("phrase", "items", F.posexplode("phrase").alias("offset", "word"))
    tokens = corpus.select(F.explode("words").alias("word"))
    counts = tokens.join(F.broadcast(places.select("word").distinct()), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = places.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return (
        ranked.groupBy("phrase", "items")
        .agg(F.min(F.struct("n", "offset", "word")).alias("rarest"))
        .where("rarest.n > 0")
        .select("phrase", "items", "rarest.word", "rarest.offset")
    )


def phrase_matches(
    docs: DataFrame,
    phrases: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    slack: int = 0,
    per_block: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """Places where ``phrases`` (from :func:`benchmark_phrases`) occur, and one row for each document.

    Returns ``id, key, n_words, start, end, exact, items``; ``start`` is the 0-based first word and
    ``end`` one past the last. Every document also has one row with null ``start``, from the same
    pass over its text. With ``slack`` above zero, places where all words of the phrase stand in any
    order in a stretch ``2 * slack`` words longer than the phrase are returned too, as ``exact = false``;
    ``start`` and ``end`` then follow from the phrase's rarest word and stay inside the document.
    """
    phrases = materialize(phrases)
    blocks = max(1, -(-phrases.count() // per_block))
    # The empty string is no word; in front of the words it stands for the document itself.
    corpus = docs.select(
        F.col(id_col).alias("id"),
        text_key(F.col(text_col)).alias("key"),
        F.concat(F.array(F.lit("")), plain_words(F.col(text_col))).alias("words"),
    )
    postings = corpus.select("*", F.posexplode("words").alias("place", "posted"))
    found = []
    for block in range(blocks):
        part = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block)
        wanted = materialize(_with_rarest_word(part, corpus))
        if not block:
            marker = wanted.sparkSession.range(1).select(
                F.array().cast(wanted.schema["phrase"].dataType).alias("phrase"),
                F.array().cast(wanted.schema["items"].dataType).alias("items"),
                F.lit("").alias("word"),
                F.lit(0).alias("offset"),
            )
            wanted = wanted.unionByName(marker)
        start, size = F.col("place") - F.col("offset"), F.size("phrase")
        # A reordered phrase may begin before the document does; the empty string in front equals no phrase.
        exact = F.slice("words", (F.greatest(start, F.lit(0)) if slack else start) + 1, size) == F.col("phrase")
        fits = exact | _all_near(size, slack) if slack else (start > 0) & exact
        hits = postings.join(
            F.broadcast(wanted), (F.col("posted") == F.col("word")) & ((F.col("posted") == "") | fits)
        )
        first, end = start - 1, start - 1 + size
        if slack:
            first, end = F.greatest(first, F.lit(0)), F.least(end, F.size("words") - 1)
        real = F.col("posted") != ""
        found.append(
            hits.select(
                "id",
                "key",
                (F.size("words") - 1).cast("long").alias("n_words"),
                F.when(real, first).alias("start"),
                F.when(real, end).alias("end"),
                F.when(real, exact if slack else F.lit(True)).alias("exact"),
                "items",
            )
        )
    return reduce(DataFrame.unionByName, found)


def _all_near(size: Column, slack: int) -> Column:
    """Whether any stretch around the posted word holds all words of the phrase."""
    width = size + 2 * slack
    begins = F.sequence(F.greatest(F.col("place") - width + 1, F.lit(1)), F.greatest("place", F.lit(1)))
    return F.exists(begins, lambda at: F.size(F.array_except("phrase", F.slice("words", at + 1, width))) == 0)


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    length: int = PHRASE_WORDS,
) -> DataFrame:
    """``id, key, n_words, n_hit, items`` for each document: the words inside any occurrence of a
    test phrase, and the sorted ids (as strings) of the items whose phrases occur.

    Null and empty texts have no words and no hits. Rows equal in id and text are one document and
    give one row. Items without an id mark words but are not listed. An empty benchmark leaves every
    document clean.
    """
    found = phrase_matches(docs, benchmark_phrases(items, item_id_col, item_text_col, length), id_col, text_col)
    per_doc = found.groupBy("id", "key").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end")))).alias("spans"),
        F.array_sort(
            F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda x: x.cast("string"))
        ).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda so_far, span: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["end"]))).alias("n"),
            F.greatest(so_far["end"], span["end"]).alias("end"),
        ),
        lambda so_far: so_far["n"],
    )
    return per_doc.select("id", "key", "n_words", covered.cast("long").alias("n_hit"), "items")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages of ten words, and in which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
