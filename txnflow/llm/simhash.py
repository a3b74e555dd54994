"""Near-duplicate documents by SimHash fingerprints and an inverted index over their byte positions.

Two 64-bit fingerprints that differ in at most ``d`` bits agree in at least ``8 - d`` of their eight
bytes. The index therefore lists every fingerprint under each choice of ``8 - d`` byte positions
with their values: two fingerprints meet in a list exactly when they share that guaranteed number
of positional bytes. A list can differ only in the remaining ``d`` bytes, so it never holds more than
``256 ** d`` different fingerprints, however many documents are copies of each other. The bit
distance is then verified inside each list without comparing all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.components import connected_components
from txnflow.llm.text import text_key
from txnflow.session import materialize
from txnflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; zero for a text without words.

    A-Z are lowered and words end at ASCII white space. Repeated shingles count each time; a text of
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, zip(*(words[i:] for i in range(width)))))
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK):
        block = np.fromiter(hashes, dtype="<u8", count=min(BLOCK, total - start))
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view("<i8")[0])


def fingerprints(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    with_key: bool = False,
) -> DataFrame:
    """``id, fp`` for every row of ``docs``, or ``id, key, fp`` with the hash of its text."""
    own = {"id": F.col(id_col).cast("long")} | ({"key": text_key(F.col(text_col))} if with_key else {})

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts = batch.columns
            found = [fingerprint(text.as_py(), shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.int64())], [*names, "fp"])

    names = list(own)
    rows = docs.select(*(column.alias(name) for name, column in own.items()), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, ", ".join(f"{name} long" for name in [*names, "fp"]))


def _free_bits(chosen: tuple[int, ...]) -> list[int]:
    """Single-bit masks of the byte positions outside ``chosen``."""
    return [1 << bit for bit in range(64) if bit // 8 not in chosen]


def link_lists(lists: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], free: np.ndarray, max_bits: int):
    """Edges joining the fingerprints of each list that lie within ``max_bits`` (1 or 2) bits.

    ``lists`` gives arrays (choice, key, fp) that hold whole lists, sorted by choice and key. Two
    values are at most two bits apart exactly when some value is at most one bit from both. So each
    fingerprint is entered under itself and its one-bit neighbours, and those entered under the
    same value are linked: about 8 * d entries for each fingerprint, not one for each pair.
    """
    for choice, key, fp in lists:
        new = np.ones(len(fp) + 1, dtype=bool)
        new[1:-1] = (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])
        crowded = ~(new[:-1] & new[1:])
        if not crowded.any():
            continue
        run, choice, fp = np.cumsum(new[:-1])[crowded], choice[crowded], fp[crowded]
        near = np.concatenate([fp[:, None], fp[:, None] ^ free[choice]], axis=1)
        width, n = near.shape[1], len(fp)
        run, near, owner = np.repeat(run, width), near.ravel(), np.repeat(np.arange(n), width)
        order = np.lexsort((near, run))
        run, near, owner, own = run[order], near[order], owner[order], (order % width == 0)
        first = np.ones(len(near), dtype=bool)
        first[1:] = (run[1:] != run[:-1]) | (near[1:] != near[:-1])
        starts, group = np.flatnonzero(first), np.cumsum(first) - 1
        if max_bits == 1:
            usable = np.logical_or.reduceat(own, starts)[group]
        else:
            usable = np.ones(len(near), dtype=bool)
        label = np.arange(n)
        while True:
            lowest = np.minimum.reduceat(np.where(usable, label[owner], n), starts)
            spread = np.empty(len(near), dtype=np.int64)
            spread[order] = np.where(usable, lowest[group], n)
            moved = np.minimum(label, spread.reshape(n, width).min(axis=1))
            moved = moved[moved]
            if (moved == label).all():
                break
            label = moved
        joined = label != np.arange(n)
        yield fp[joined], fp[label[joined]]


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Regroup sorted batches so that no list is cut; at most one list is carried over."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        last = (part[0] == part[0][-1]) & (part[1] == part[1][-1])
        cut = int(np.argmax(last))
        if cut or held and (held[-1][0][-1] != part[0][0] or held[-1][1][-1] != part[1][0]):
            yield tuple(np.concatenate([*(h[i] for h in held), part[i][:cut]]) for i in range(3))
            held = []
        held.append(tuple(x[cut:] for x in part))
    if held:
        yield tuple(np.concatenate([h[i] for h in held]) for i in range(3))


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links between different fingerprints (column ``fp``) such that two of them are
    connected exactly when a chain of steps of at most ``max_bits`` bits joins them."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    choices = list(combinations(range(8), 8 - max_bits))
    masks = [sum(0xFF << (8 * byte) for byte in chosen) for chosen in choices]
    free = np.array([_free_bits(chosen) for chosen in choices], dtype=np.uint64).view(np.int64)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    posted = distinct.select(
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(mask)).alias("key"), "fp")
                    for i, mask in enumerate(signed)
                )
            )
        ).alias("p")
    ).select("p.*")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in link_lists(_whole_lists(batches), free, max_bits):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    lists = posted.repartition("choice", "key").sortWithinPartitions("choice", "key")
    return lists.mapInArrow(link, "a long, b long")


def _with_roots(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``fp, first, root``: the different fingerprints with the smallest one of their group."""
    roots = connected_components(near_links(distinct, max_bits))
    return distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id, fp, component_id`` for every row: its fingerprint and the smallest id of its group.

    A group is everything reachable through fingerprints at most ``max_bits`` bits apart. Null and
    empty texts have fingerprint zero and are linked like any other. Repeated rows each give a row.
    A null id is never chosen while its group has another.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first"))
    placed = _with_roots(distinct, max_bits)
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(placed.join(lowest, "root").select("fp", "component_id"), "fp").select("id", "fp", "component_id")


def first_of_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id, key``: one document of every group of near duplicates, told by its id and the hash of its text.

    It is the one with the smallest id, a null id only where the group has no other. Of different
    texts that share this id, the one with the smallest hash is taken.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle_words, with_key=True))
    document = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")
    distinct = marked.groupBy("fp").agg(F.min(document).alias("first"))
    firsts = _with_roots(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first"))
    return firsts.select("first.id", "first.key")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
    )
