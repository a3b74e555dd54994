"""Token ids on disk: each document compressed on its own with one shared zstandard dictionary.

The store is a folder of two tables. ``dictionary`` has one row: the dictionary and its SHA-256.
``blocks`` has rows of up to some thousand documents in ascending id order: their compressed ids one
after another in ``data``, with the ids, token counts and byte offsets of each, the number of ids before
them in their shard, and the hash of the dictionary they need. One short document is read by its offset without touching its neighbours.
Spark writes and commits the tables, so the store may lie in any file system that Spark reaches.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnflow.llm.text import text_key
from txnflow.session import work_path
from txnflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCS = 2000
SAMPLE_CHARS = 8000
LEVEL = 3
BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 4096
ROWS_PER_BATCH = 500
CACHED_WORDS = 800_000
WORDS_PER_CALL = 500
WORD_END = "</w>"
MARKS_AFTER_WORD = re.compile(r"[.,!#$%&*](?<=[^\W_].)[.,!#$%&*]*(?= )")
BLOCK_SCHEMA = (
    "shard int, start long, first_id long, last_id long, doc_ids array<long>, n_tokens array<int>, "
    "offsets array<int>, dictionary_hash string, data binary"
)


class TokenEncoder:
    """Encodes texts piece by piece; pieces met before come from a cache, which is emptied when full.

    The tokenizer lowers letters, drops white space and keeps letters, digits and punctuation apart.
    So a text may be lowered first, cut at spaces and line ends, and words parted from the common marks
    that follow them without changing its ids; this makes most pieces plain words. Texts with
    special tokens, or letters whose lower case depends on their place or combines anew, are cut at spaces only. Ids
    are little-endian unsigned 32-bit numbers.

    New pieces of letters alone are encoded many at a time: each ends with the first id that marks a word's end.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [self._plain(text).split(" ") for text in texts]
        new = list(set().union(*pieces).difference(self.known))
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, list(set().union(*pieces))
        words = [piece for piece in new if piece.isalpha()]
        for start in range(0, len(words), WORDS_PER_CALL):
            part = words[start : start + WORDS_PER_CALL]
            (found,) = self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4")
            data, edges = ids.tobytes(), [0, *((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()]
            self.known.update(zip(part, map(data.__getitem__, map(slice, edges, edges[1:])), strict=True))
        others = [piece for piece in new if not piece.isalpha()]
        for start in range(0, len(others), WORDS_PER_CALL):
            part = others[start : start + WORDS_PER_CALL]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[piece] = pack(f"<{len(ids := found.ids)}I", *ids)
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]

    @staticmethod
    def _plain(text: str) -> str:
        lowered = text.lower()
        if "<|" in text or "Σ" in text or not (is_normalized("NFC", text) and is_normalized("NFC", lowered)):
            return text
        return MARKS_AFTER_WORD.sub(r" \g<0>", lowered.replace("\n", " "))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> TokenEncoder:
    """The encoder of a tokenizer file's content, kept with its cache while the process lives."""
    return TokenEncoder(definition)


def train_dictionary(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> bytes:
    """A zstandard dictionary for serialized ids, from at most ``SAMPLE_DOCS`` texts of at most
    ``SAMPLE_CHARS`` characters, chosen by a hash of their id. Empty where there is too little to learn from."""
    hashed = docs.select(F.xxhash64(id_col).alias("h"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    # Ids with the lowest hashes are enough for several times the sample; the texts of others are not looked at.
    share = min(1.0, 8 * SAMPLE_DOCS / max(docs.count(), 1))
    given = hashed.where((F.col("h") <= int((2 * share - 1) * ((1 << 63) - 1024))) & (F.char_length("text") <= SAMPLE_CHARS))
    # The sample is chosen by hashes alone, so that no task sends texts it does not need.
    chosen = given.select("h", "key").distinct().orderBy("h", "key").limit(SAMPLE_DOCS)
    texts = [row["text"] for row in given.join(F.broadcast(chosen), ["h", "key"]).dropDuplicates(["h", "key"]).collect()]
    samples = [ids for ids in TokenEncoder(definition).encode(texts) if ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(content: bytes) -> dict:
    if not content:
        return {}
    shared = zstandard.ZstdCompressionDict(content)
    shared.precompute_compress(level=LEVEL)
    return {"dict_data": shared}


def write_tokens(
    docs: DataFrame, folder: str, definition: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text of ``docs``, add ``end_id`` and write the store to the new folder ``folder``.

    ``definition`` is the content of a tokenizer file. Null texts are empty. Documents lie in
    ascending id order, null ids first; rows sharing an id stand next to each other in a fixed order.
    """
    dictionary = train_dictionary(docs, definition, id_col, text_col)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, content binary").write.parquet(f"{folder}/dictionary")
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = load_encoder(definition), zstandard.ZstdCompressor(LEVEL, **_dictionary(dictionary))
        shard, written = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def packed() -> pa.RecordBatch:
            numbers = [i for i in ids if i is not None]
            row = {
                "shard": shard, "start": written, "first_id": min(numbers, default=None), "last_id": max(numbers, default=None),
                "doc_ids": ids, "n_tokens": counts, "offsets": np.cumsum([0, *map(len, frames)]).tolist(),
                "dictionary_hash": digest, "data": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                encoded = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                for doc_id, tokens in zip(part.column(0).to_pylist(), encoded):
                    frame = compressor.compress(tokens + end)
                    ids.append(doc_id)
                    counts.append(len(tokens) // 4 + 1)
                    frames.append(frame)
                    size += len(frame)
                    if size >= BLOCK_BYTES or len(ids) >= BLOCK_DOCS:
                        yield packed()
                        written, ids, counts, frames, size = written + sum(counts), [], [], [], 0
        if ids:
            yield packed()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id", text_key(F.col("text"))).sortWithinPartitions("id", text_key(F.col("text")))
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")


BLOCK_ARROW = pa.schema(
    [
        ("shard", pa.int32()), ("start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32())),
        ("dictionary_hash", pa.string()), ("data", pa.binary()),
    ]
)


def _load_dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    content = bytes(row["content"])
    if hashlib.sha256(content).hexdigest() != row["hash"]:
        raise ValueError("the dictionary does not have its recorded hash")
    return row["hash"], content


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: every document of a store with its ids as little-endian
    unsigned 32-bit numbers; ``start`` counts the ids of all documents before it."""
    digest, dictionary = _load_dictionary(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(**_dictionary(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError("a block needs another dictionary")
                data, offsets = memoryview(row["data"]), row["offsets"]
                before = np.cumsum([row["start"], *row["n_tokens"]])
                for start in range(0, len(row["doc_ids"]), ROWS_PER_BATCH):
                    part = range(start, min(start + ROWS_PER_BATCH, len(row["doc_ids"])))
                    ids = [reader.decompress(data[offsets[i] : offsets[i + 1]]) for i in part]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["shard"]] * len(part), pa.int32()),
                            pa.array([row["doc_ids"][i] for i in part], pa.int64()),
                            pa.array(before[part.start : part.stop], pa.int64()),
                            pa.array([len(x) // 4 for x in ids], pa.int64()),
                            pa.array(ids, pa.binary()),
                        ],
                        ["shard", "doc_id", "before", "n_tokens", "ids"],
                    )

    schema = "shard int, doc_id long, before long, n_tokens long, ids binary"
    columns = ["shard", "start", "doc_ids", "n_tokens", "offsets", "dictionary_hash", "data"]
    # One row for each task that wrote the store, so the table is small whatever the store holds.
    starts = F.broadcast(_shard_starts(blocks))
    return blocks.select(*columns).mapInArrow(run, schema).join(starts, "shard").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def _shard_starts(blocks: DataFrame) -> DataFrame:
    """``shard, base``: ids in all shards before each."""
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda x, n: x + n)
    shards = blocks.groupBy("shard").agg(F.sum(total).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document (several if its id repeats), decompressing nothing else."""
    _, dictionary = _load_dictionary(spark, folder)
    reader = zstandard.ZstdDecompressor(**_dictionary(dictionary))
    near = spark.read.parquet(f"{folder}/blocks").where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
    places = near.select("offsets", "data", F.posexplode("doc_ids").alias("i", "id")).where(F.col("id") == doc_id)
    start = F.get("offsets", F.col("i"))
    frames = places.select(F.substring("data", start + 1, F.get("offsets", F.col("i") + 1) - start)).collect()
    return [np.frombuffer(reader.decompress(bytes(row[0])), dtype="<u4") for row in frames]


def read_tokenizer(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The content of a tokenizer file in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a new store, read it back and list each document's place in it."""
    path = work_path(spark, "token-ids")
    write_tokens(read_table(spark, folder, "documents"), path, read_tokenizer())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
