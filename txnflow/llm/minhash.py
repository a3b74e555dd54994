"""Near-duplicate documents by shingle sets: MinHash bands propose pairs, odd sketches sift them, full sets decide.

Each document becomes the set of its three-word shingles; documents with equal sets form one class, and
only classes are compared. Classes meet in a bucket when four MinHash values of one of 24 bands agree, so
two sets whose similarity just reaches 0.85 are missed with a probability of 2e-8.

An odd sketch folds a set's MinHash samples (the lowest hash in each of 2048 ranges) into a bitmap of
parities. Equal samples cancel in the XOR of two sketches, so its bit count tells how many samples differ
and estimates high similarities to within 0.01 or less. Pairs that pass are confirmed on the full sets.

A bucket may hold millions of near copies, so its pairs are never listed. First each bucket is dealt into
slots of a few classes and pairs within a slot that look similar are confirmed; this joins nearly all that
belongs together. Then only classes outside their bucket's main group are compared with the others in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.components import connected_components
from txnflow.session import materialize
from txnflow.sources.tables import read_table

SHINGLE_WORDS = 3
MIN_PERCENT = 85
BANDS, BAND_VALUES = 24, 4
SAMPLES, SKETCH_BITS = 2048, 2048
SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]
SLOT_CLASSES = 8
# How far an estimate may lie below the true similarity: for small sets, and what large ones add.
DEVIATION, LARGE_DEVIATION = 0.025, 0.025
SET_BLOCK = 1 << 10

_random = np.random.default_rng(85)
_MASKS = _random.integers(0, 1 << 63, (BANDS * BAND_VALUES, 1), dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, (BANDS * BAND_VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a UTF-8 text's different shingles, A-Z lowered; fewer words are one shingle."""
    words = (text or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = set(map(b" ".join, zip(*(words[i:] for i in range(width)))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles), dtype=np.uint64, count=len(shingles)))


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The lowest value of a set that is not empty under each of the random permutations."""
    lowest = np.full(len(_MASKS), np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), SET_BLOCK):
        np.minimum(lowest, ((hashes[start : start + SET_BLOCK] ^ _MASKS) * _FACTORS).min(axis=1), out=lowest)
    return lowest


def odd_sketch(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """The parity bitmap of a sorted set's samples as 64-bit numbers, and the number of samples."""
    ranges = hashes // np.uint64((1 << 64) // SAMPLES)
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = ranges[1:] != ranges[:-1]
    places = (hashes[first] % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS) & 1 == 1).view(np.int64), int(first.sum())


def _set_key(hashes: np.ndarray) -> bytes:
    return xxhash.xxh128_digest(hashes.tobytes())


def _signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, n, set_key, samples, bands, sketch`` for every row; the last three are null for an empty set."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                hashes = shingle_set(text.as_py(), shingle_words)
                if not len(hashes):
                    rows.append({"n": 0})
                    continue
                sketch, samples = odd_sketch(hashes)
                bands = [
                    xxhash.xxh64_intdigest(values.tobytes(), seed=band) - (1 << 63)
                    for band, values in enumerate(min_hashes(hashes).reshape(BANDS, BAND_VALUES))
                ]
                rows.append({"n": len(hashes), "set_key": _set_key(hashes), "samples": samples, "bands": bands, "sketch": sketch})
            found = pa.RecordBatch.from_pylist(rows, schema=arrow)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["id", *arrow.names])

    arrow = pa.schema(
        [
            ("n", pa.int64()), ("set_key", pa.binary()), ("samples", pa.int64()),
            ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())),
        ]
    )
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "id long, n long, set_key binary, samples long, bands array<long>, sketch array<long>")


def _looks_similar(min_percent: int, deviations: int) -> Column:
    """Whether the sketches of rows ``a`` and ``b`` put their similarity above the limit less ``deviations``.

    Sets larger than the number of ranges lose samples, small ones hardly any; ``filled`` is the share of
    ranges that a set of some size reaches, which gives the samples to expect from the union.
    """
    limit = min_percent / 100
    filled = lambda n: 1 - F.exp(-n / SAMPLES)
    differing = sum((F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in SKETCH), F.lit(0))
    changed = -SKETCH_BITS / 2 * F.ln(F.greatest(1 - 2 * differing / SKETCH_BITS, F.lit(1e-9)))
    samples, (n_a, n_b) = F.col("a.samples") + F.col("b.samples"), (F.col("a.n"), F.col("b.n"))
    union = samples * filled((n_a + n_b) / (1 + limit)) / (filled(n_a) + filled(n_b))
    sizes = 100 * F.least(n_a, n_b) >= min_percent * F.greatest(n_a, n_b)
    least = limit - deviations * (DEVIATION + LARGE_DEVIATION * filled(F.least(n_a, n_b)))
    return sizes & ((samples - changed) / 2 >= least * union)


def _full_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``node, hashes`` for the classes ``wanted`` (``node, id, set_key``), computed from one document of each."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_set_key, sets), pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set_key", "hashes"],
            )

    ids = wanted.select(F.col("id").alias("wanted_id")).distinct()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    texts = rows.join(ids, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
    sets = texts.mapInArrow(compute, "set_key binary, hashes array<long>")
    return sets.join(wanted.select("node", "set_key"), "set_key").select("node", "hashes").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    first, second = (sets.select(F.col("node").alias(x), F.col("hashes").alias(f"set_{x}")) for x in "ab")
    shared, total = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return pairs.distinct().join(first, "a").join(second, "b").where(100 * shared >= min_percent * (total - shared)).select("a", "b")


def similar_classes(docs: DataFrame, classes: DataFrame, id_col: str, text_col: str, shingle_words: int, min_percent: int) -> DataFrame:
    """``node, root``: the classes that are linked to others, with the smallest class of their component."""
    posted = classes.select("node", F.explode("bands").alias("bucket"))
    crowded = posted.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    slot = F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("size") / SLOT_CLASSES))
    members = materialize(posted.join(crowded, "bucket").select("bucket", "node", slot.alias("slot")))
    sketch = [F.get("sketch", F.lit(i)).alias(name) for i, name in enumerate(SKETCH)]
    sketches = classes.select("node", "n", "samples", *sketch)
    wanted = classes.select("node", "id", "set_key").join(members.select("node").distinct(), "node", "left_semi")
    sets = materialize(_full_sets(docs, wanted, id_col, text_col, shingle_words))

    dealt = members.join(sketches, "node")
    met = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.slot") == F.col("b.slot")) & (F.col("a.node") < F.col("b.node"))
    near = dealt.alias("a").join(dealt.alias("b"), met & _looks_similar(min_percent, 0))
    links = materialize(_confirmed(near.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), sets, min_percent))

    roots = connected_components(links).withColumnRenamed("node", "linked")
    placed = members.join(roots, F.col("node") == F.col("linked"), "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    groups = placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("held"))
    main = groups.groupBy("bucket").agg(F.max_by("root", F.struct("held", "root")).alias("main"), F.count(F.lit(1)).alias("groups"))
    mixed = placed.join(main.where("groups > 1").select("bucket", "main"), "bucket")
    mixed = mixed.join(classes.select("node", "n", "samples", "bands", *sketch), "node")
    # Pairs with the main group appear once, from the other side; pairs outside it once, from the smaller class;
    # of all buckets that two classes share, only the first counts.
    apart = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.root") != F.col("b.root"))
    once = (F.col("b.root") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))
    first = F.get(F.array_intersect("a.bands", "b.bands"), F.lit(0)) == F.col("a.bucket")
    left = mixed.where("root <> main").alias("a").join(mixed.alias("b"), apart & once & _looks_similar(min_percent, 1) & first)
    pair = (F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
    return connected_components(links.unionByName(_confirmed(left.select(*pair), sets, min_percent)))


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """``id, n_shingles, component_id`` for every row: its set's size and the smallest id it is linked to.

    Two documents are linked when their sets share at least ``min_percent`` of their union. Null texts and
    texts without words have an empty set and are linked with nothing. Repeated rows each give a row; a null
    id is never chosen while its component has another. Other columns of ``docs`` are not read.
    """
    marked = materialize(_signatures(docs, id_col, text_col, shingle_words))
    filled = marked.where("n > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), *(F.any_value(c).alias(c) for c in ("n", "samples", "bands", "sketch"))
    )
    classes = materialize(filled.withColumn("node", F.monotonically_increasing_id()))
    roots = similar_classes(docs, classes, id_col, text_col, shingle_words, min_percent).withColumnRenamed("node", "linked")
    placed = classes.select("node", "id", "set_key").join(roots, F.col("node") == F.col("linked"), "left")
    placed = placed.select("id", "set_key", F.coalesce("root", "node").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    found = placed.join(lowest, "root").select("set_key", "component_id")
    return marked.select("id", "n", "set_key").join(found, "set_key", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count, the component of similar documents it is in, and whether it is kept."""
    return similar_documents(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
