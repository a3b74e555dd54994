"""From raw documents to token ids: quality rules, repeated lines, near duplicates, benchmark passages, encoding.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps with their columns;
the last returns token ids. Between stages the rows are written as Parquet, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from txnflow.llm.text import text_key, where_computed
from txnflow.session import work_path
from txnflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return where_computed(quality.judge(docs), F.col("kept")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of three or more lines that occur earlier; drop documents left without a word."""
    changed = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.char_length("kept_text").cast(docs.schema["n_chars"].dataType))
    with_words = (F.col("n_removed") == 0) | F.col("kept_text").rlike(r"[^ \t-\r]")
    kept = where_computed(line_dedup.drop_repeated_lines(docs), with_words)
    return kept.select(F.when(F.col("n_removed") > 0, changed).otherwise(F.col("row")).alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id.

    Documents are told apart by id and text, so different texts that share an id, or have none, are
    judged each on its own. Of rows equal in both one stays.
    """
    firsts = simhash.first_of_near_duplicates(docs).select(
        F.struct("id", "key").alias("first")
    )
    # One column holds both, so that the join and the removal of equal rows need one shuffle. Null ids in it are equal.
    marked = docs.withColumn("document_", F.struct(F.col("doc_id").cast("long").alias("id"), text_key(F.col("text")).alias("key")))
    return marked.join(firsts, F.col("document_") == F.col("first"), "left_semi").dropDuplicates(["document_"]).drop("document_")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = decontamination.contamination(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0")
    hit = found.select(F.col("id").alias("hit_id"), F.col("key").alias("hit_key"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]) & (text_key(docs["text"]) == hit["hit_key"]), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: the byte-level BPE ids of every document that is left."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks()).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
