"""Removal of word sequences that an earlier document already holds, with an FM-index per shard.

Documents are not compared with every shard. Each window of consecutive words names an anchor, the
four-word group in it with the lowest hash, so equal windows always name the same anchor. Anchors of
a single document are set aside first. The passages around the others meet in the shard of their
anchor, where an FM-index of the distinct passages tells the earliest document of every window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.fm_index import FMIndex
from txnflow.llm.text import text_key
from txnflow.sources.tables import read_table

WINDOW_WORDS = 13
ANCHOR_WORDS = 4
SHARD_ROWS = 20_000
FIRST_ID = -(1 << 63)
MIX = np.uint64(0x9E3779B97F4A7C15)
BLANK = re.compile(rb"[ \t-\r]")
BLOCK_BYTES = 1 << 16
# An odd number and its inverse modulo 2 ** 64.
STEP = 0xD6E8FEB86659FD93
STEP_BACK = pow(STEP, -1, 1 << 64)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(32)) * MIX
    codes = (codes ^ codes >> np.uint64(29)) * MIX
    return codes ^ codes >> np.uint64(32)


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse."""
    return tuple(np.cumprod(np.full(length, base, dtype=np.uint64)) for base in (STEP, STEP_BACK))


POWERS = _powers(2 * BLOCK_BYTES)

# A number for every byte; zero for white space only.
BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64))
BYTE_CODES[[9, 10, 11, 12, 13, 32]] = 0


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash for every word of ``text``, split at ASCII white space.

    A word's hash is a polynomial of its bytes. Powers count from the start of a block of text and
    are taken back to the start of each word, so all words of a block are hashed at once.
    """
    found, at = [np.empty(0, dtype=np.uint64)], 0
    while at < len(text):
        blank = BLANK.search(text, at + BLOCK_BYTES)
        end = blank.end() if blank else len(text)
        values = BYTE_CODES[np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at)]
        inside = values != 0
        starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]))
        if len(starts):
            # Only a block that ends in a very long word outgrows the prepared powers.
            forth, back = POWERS if len(values) <= len(POWERS[0]) else _powers(len(values))
            values *= forth[: len(values)]
            found.append(_mixed(np.add.reduceat(values, starts) * back[starts]))
        at = end
    return np.concatenate(found)


def anchors(codes: np.ndarray, window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, first, last``: for each run of windows that name the same anchor its hash and the
    first and last window. ``codes`` are the hashes of a text's words."""
    if len(codes) < window:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(3))
    width = min(ANCHOR_WORDS, window)
    lowest = np.zeros(len(codes) - width + 1, dtype=np.uint64)
    for i in range(width):
        lowest *= MIX
        lowest += codes[i : i + len(lowest)]
    # The minimum over all groups of a window, from minima over runs of doubling length.
    groups, seen = window - width + 1, 1
    while seen < groups:
        step = min(seen, groups - seen)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        seen += step
    starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    return lowest[starts].view(np.int64), starts, np.append(starts[1:], len(lowest)) - 1


def _shard_matches(contents: list[bytes], ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, start, end`` for runs of windows in ``contents`` (64-bit word codes) that also occur in a
    row with a smaller id; ``end`` is one past the last word."""
    known: dict[bytes, int] = {}
    which = np.fromiter((known.setdefault(c, len(known)) for c in contents), dtype=np.int64, count=len(contents))
    first = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(first, which, ids)
    # A separator, the lowest symbol, follows every distinct passage.
    sizes = np.fromiter((len(c) // 8 for c in known), dtype=np.int64, count=len(known))
    symbols, numbered = np.unique(np.frombuffer(b"".join(known), dtype="<u8"), return_inverse=True)
    owner = np.repeat(np.arange(len(known)), sizes + 1)
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(len(owner), dtype=np.int64)
    text[np.arange(len(numbered)) + np.repeat(np.arange(len(known)), sizes)] = numbered + 1
    index = FMIndex(text, len(symbols) + 1, window)
    n_windows = sizes - window + 1
    offset = np.cumsum(n_windows) - n_windows
    at = np.arange(n_windows.sum()) + np.repeat(begins - offset, n_windows)
    # Windows that stand in one place only are no earlier than their own passage.
    low, high = index.search(np.lib.stride_tricks.sliding_window_view(text, window)[at], least=2)
    earliest, several = first[owner[at]], high > low
    if several.any():
        ranges, one, back = np.unique(low[several], return_index=True, return_inverse=True)
        cuts = np.stack([ranges, high[several][one]], axis=1).ravel()
        by_place = np.append(first[owner[index.places]], np.iinfo(np.int64).max)
        earliest[several] = np.minimum.reduceat(by_place, cuts)[::2][back]
    # Back to the rows: each window of a row is repeated where an earlier id holds it.
    rows = np.repeat(np.arange(len(contents)), n_windows[which])
    row_offset = np.cumsum(n_windows[which]) - n_windows[which]
    place = np.arange(len(rows)) - row_offset[rows]
    hit = earliest[offset[which[rows]] + place] < ids[rows]
    rows, place = rows[hit], place[hit]
    new = np.ones(len(rows) + 1, dtype=bool)
    new[1:-1] = (rows[1:] != rows[:-1]) | (place[1:] != place[:-1] + 1)
    opens, closes = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    return rows[opens], place[opens], place[closes] + window


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by anchor, regrouped into shards that never part the rows of an anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SHARD_ROWS:
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            cut = int(np.argmax(anchor == anchor[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def repeated_spans(packed: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``id, key, start, end``: stretches of words made of windows that a document with a smaller id holds.

    ``packed`` comes from :func:`pack_documents`. Words are compared by their 64-bit hashes.
    """

    def name_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            found = [np.unique(anchors(word_codes(reader.decompress(t.as_py())), window)[0]) for t in batch.column(2)]
            rows = np.repeat(np.arange(batch.num_rows), [len(f) for f in found])
            own = [batch.column(i).take(pa.array(rows)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(np.concatenate(found), pa.int64())], ["id", "key", "anchor"])

    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc_id, key, text, wanted in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                if not wanted.is_valid:
                    continue
                codes = word_codes(reader.decompress(text))
                anchor, first, last = anchors(codes, window)
                chosen = np.flatnonzero(np.isin(anchor, wanted.values.to_numpy()))
                data = codes.astype("<u8").tobytes()
                parts = [data[8 * first[i] : 8 * (last[i] + window)] for i in chosen]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[chosen]), pa.array(np.full(len(chosen), doc_id)), pa.array(np.full(len(chosen), key)),
                        pa.array(first[chosen], pa.int64()), pa.array(parts, pa.binary()),
                    ],
                    ["anchor", "id", "key", "first", "passage"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            ids, keys, first = (shard[name].to_numpy() for name in ("id", "key", "first"))
            row, start, end = _shard_matches(shard["passage"].to_pylist(), ids, window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[row], keys[row], first[row] + start, first[row] + end)], ["id", "key", "start", "end"]
            )

    named = packed.select("id", "key", "words").mapInArrow(name_anchors, "id long, key long, anchor long")
    # Both sides are the same rows, so the anchors are computed and shuffled once. None of them is null;
    # saying so keeps the optimizer from adding that filter to one side only.
    named = named.where("id is not null and key is not null and anchor is not null")
    own, other = named.alias("own"), named.alias("other")
    elsewhere = (F.col("own.id") != F.col("other.id")) | (F.col("own.key") != F.col("other.key"))
    shared = own.join(other, (F.col("own.anchor") == F.col("other.anchor")) & elsewhere, "left_semi")
    wanted = shared.groupBy("id", "key").agg(F.collect_list("anchor").alias("anchors"))
    # A left join, like the one that removes the words later: both then read the texts from one shuffle.
    passages = packed.join(wanted, ["id", "key"], "left").select("id", "key", "words", "anchors").mapInArrow(
        cut_passages, "anchor long, id long, key long, first long, passage binary"
    )
    return passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        search, "id long, key long, start long, end long"
    )


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, key, words``: the texts compressed for the way through shuffles; a null id sorts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            texts = pa.array([packer.compress(text.as_py() or b"") for text in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], ["id", "key", "words"])

    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(FIRST_ID)).alias("id"),
        text_key(F.col(text_col)).alias("key"),
        F.col(text_col).cast("binary").alias("words"),
    )
    return rows.mapInArrow(run, "id long, key long, words binary")


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each row's words, joined by single spaces in UTF-8, without
    those covered by a window of ``window`` words that also starts in a document with a smaller id.

    Windows are judged on the input. Null and empty texts have no words; texts shorter than a window
    stay whole. Rows that share an id are not earlier than each other. A null id counts as the smallest.
    """
    packed = pack_documents(docs, id_col, text_col)
    spans = repeated_spans(packed, window).groupBy("id", "key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3))):
                words = reader.decompress(text.as_py()).split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if starts.is_valid:
                    np.add.at(gone, starts.values.to_numpy(), 1)
                    np.add.at(gone, ends.values.to_numpy(), -1)
                    words_left = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
                else:
                    words_left = words
                counts.append(len(words))
                removed.append(len(words) - len(words_left))
                kept.append(b" ".join(words_left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_words", "n_removed", "kept"],
            )

    joined = packed.join(spans, ["id", "key"], "left").select("id", "words", "starts", "ends")
    done = joined.mapInArrow(remove, "id long, n_words long, n_removed long, kept binary")
    return done.select(F.nullif("id", F.lit(FIRST_ID)).alias("doc_id"), "n_words", "n_removed", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier document's passages, and a digest of the rest."""
    return drop_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
