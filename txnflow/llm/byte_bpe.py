"""Byte-level BPE token ids for whole documents, encoded as a tree of halves.

A long text is encoded half by half. Joining two halves re-encodes only a window around the middle:
the window grows on either side until it reaches a place where a space follows a character that is
no white space. No piece of the split pattern crosses such a place, and how the text on one side is
cut into pieces does not depend on the other side, so the ids outside the window stand. Decoding
joins the bytes of the halves in the same tree.

A long run of white space is one piece of the split pattern (all but its last character, where a word
follows) and is encoded as such, because the pattern's own search through it overflows.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pattern that the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 14
# Python counts four control characters as white space that the split pattern does not.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")
ROWS_PER_BATCH = 500


@lru_cache(maxsize=4)
def load_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once in each process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _last_cut(text: str) -> int:
    """The last place where a space follows a character that is no white space; 0 if there is none."""
    at = text.rfind(" ")
    while at > 0 and text[at - 1].isspace():
        at = text.rfind(" ", 0, at)
    return max(at, 0)


def _first_cut(text: str) -> int:
    """The first such place after the start; the text's length if there is none."""
    at = text.find(" ", 1)
    while at > 0 and text[at - 1].isspace():
        at = text.find(" ", at + 1)
    return at if at > 0 else len(text)


def encode(text: str, encoding: tiktoken.Encoding, leaf: int = LEAF_CHARS) -> np.ndarray:
    """The ids of ``text`` without special tokens."""
    if len(text) <= max(leaf, 1):
        return np.array(encoding.encode_ordinary(text), dtype=np.int32)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    a, b = encode(left, encoding, leaf), encode(right, encoding, leaf)
    tail, head = left[_last_cut(left) :], right[: _first_cut(right)]
    stable_a = len(a) - len(encoding.encode_ordinary(tail))
    stable_b = len(encoding.encode_ordinary(head))
    return np.concatenate([a[:stable_a], np.array(encoding.encode_ordinary(tail + head), dtype=np.int32), b[stable_b:]])


def encode_text(text: str, ranks: bytes, leaf: int = LEAF_CHARS) -> np.ndarray:
    """The ids of ``text``; long runs of white space are pieces of their own and stay out of the tree."""
    encoding, parts, at = load_encoding(ranks), [], 0
    for run in LONG_BLANK.finditer(text):
        # The last blank belongs to the word after it, if there is one.
        stop = run.end() - (run.end() < len(text))
        blank = load_encoding(ranks, r"\s+").encode_ordinary(text[run.start() : stop])
        parts += [encode(text[at : run.start()], encoding, leaf), np.array(blank, dtype=np.int32)]
        at = stop
    return np.concatenate([*parts, encode(text[at:], encoding, leaf)])


def decode(ids: np.ndarray, encoding: tiktoken.Encoding, leaf: int = LEAF_CHARS) -> bytes:
    """The bytes that ``ids`` stand for."""
    if len(ids) <= max(leaf, 1):
        return encoding.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode(ids[:middle], encoding, leaf) + decode(ids[middle:], encoding, leaf)


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids``: the token ids of every row's text as an array; null and empty texts have none.

    ``ranks`` is the content of a rank file. Each row is encoded on its own, repeated ones as well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                found = [encode_text(text.as_py() or "", ranks) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], ["id", "ids"]
                )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``id, ids, decoded``: the rows of :func:`encode_documents` with the bytes their ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                found = [decode(ids.values.to_numpy(), encoding) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], ["id", "ids", "decoded"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids array<int>, decoded binary")


def read_ranks(tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The content of a rank file in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE ids and of the text they decode to."""
    ranks = read_ranks()
    return decode_documents(encode_documents(read_table(spark, folder, "documents"), ranks), ranks).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
