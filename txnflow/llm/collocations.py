"""Collocations: phrases whose words occur together far more often than each part does on its own.

Phrases are counted by sorting suffixes: every word of a text starts one, followed to the longest phrase
length. All suffixes that share their first two words are routed to one group. There a multikey quicksort
splits them by one word at a time into smaller, equal and greater; the size of an equal part is the count of
the phrase read so far. Parts too small to hold a frequent phrase are abandoned without being sorted.

Each task first adds up equal suffixes of some two million words and packs them by group, so a phrase that
fills the corpus reaches its group as one counted suffix from each block of words. A language has as many groups as
its own texts need, and its words wait as numbers until they fill a block: many small packages would cost more
than their content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm.text import LOWER, UPPER
from txnflow.session import materialize
from txnflow.sources.tables import read_table

MAX_WORDS = 3
MIN_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000
SCALE = 1_000_000
BLOCK_WORDS = 1 << 21
CHUNK_WORDS = 1 << 16
GROUP_BYTES = 8 << 20
SMALL_PART = 1024
# Phrases do not reach across these; they all become END, which is then no part of any word.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
END = b";"
PLAIN = bytes.maketrans(UPPER.encode() + PIECE_ENDS + b"\t", LOWER.encode() + END * len(PIECE_ENDS) + b" ")


def words_and_ends(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lowered, and an END after each piece."""
    return [*(text or b"").translate(PLAIN).replace(END, b" " + END + b" ").split(), END]


def encoded_words(tokens: list[bytes]) -> pa.DictionaryArray:
    return pa.array(tokens, pa.binary()).dictionary_encode()


def counted_suffixes(chunks: list[pa.DictionaryArray], max_words: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The vocabulary, the different suffixes as columns of its codes (after an END all are END), and their counts.

    Every word is also entered alone, followed by an END; suffixes that are a single word are left out instead.
    """
    encoded = pa.chunked_array([*chunks, encoded_words([END] * max_words)]).unify_dictionaries()
    codes, vocabulary = np.concatenate([c.indices.to_numpy() for c in encoded.chunks]), encoded.chunk(0).dictionary
    end, size, words = codes[-1], len(vocabulary), len(codes) - max_words
    columns = [codes[:words]]
    for i in range(1, max_words):
        columns.append(np.where(columns[-1] == end, end, codes[i : i + words]))
    columns = [c[columns[1] != end] for c in columns]
    prefix = reduce(lambda known, c: np.unique(known.astype(np.int64) * size + c, return_inverse=True)[1], columns)
    _, places, counts = np.unique(prefix, return_index=True, return_counts=True)
    alone = np.bincount(codes, minlength=size)
    alone[end] = 0
    words = np.flatnonzero(alone)
    single = np.full((max_words, len(words)), end)
    single[0] = words
    longer = np.stack([c[places] for c in columns])
    return vocabulary, np.concatenate([single, longer], axis=1), np.concatenate([alone[words], counts])


def frequent_parts(columns: list[np.ndarray], counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(suffix, depth, count)`` for every prefix that occurs ``least`` times: a suffix that starts with it, its length."""
    parts = [(np.arange(len(counts)), 0)]
    while parts:
        part, depth = parts.pop()
        if depth == len(columns) or counts[part].sum() < least:
            continue
        if len(part) <= SMALL_PART:
            yield from _sorted_parts(columns, counts, part, depth, least)
            continue
        words = columns[depth][part]
        pivot = words[len(words) // 2]
        equal = part[words == pivot]
        if (count := int(counts[equal].sum())) >= least:
            yield int(equal[0]), depth + 1, count
            parts.append((equal, depth + 1))
        parts += [(part[words < pivot], depth), (part[words > pivot], depth)]


def _sorted_parts(columns, counts, part, depth, least) -> Iterator[tuple[int, int, int]]:
    """The same for a part small enough to be sorted at once."""
    part = part[np.lexsort([columns[d][part] for d in range(len(columns) - 1, depth - 1, -1)])]
    new = np.zeros(len(part), dtype=bool)
    new[0] = True
    for at in range(depth, len(columns)):
        words = columns[at][part]
        new[1:] |= words[1:] != words[:-1]
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(counts[part], starts)
        for i in np.flatnonzero(totals >= least):
            yield int(part[starts[i]]), at + 1, int(totals[i])


def _language(lang_col: str) -> Column:
    return F.coalesce(F.col(lang_col), F.lit("und")).alias("lang")


def _packed_suffixes(docs: DataFrame, text_col: str, lang_col: str, max_words: int, groups: dict[str, int]) -> DataFrame:
    """``lang, part, suffixes``: counted suffixes by language and group, packed as small Arrow tables.

    ``groups`` has the number of groups of each language that needs more than one."""

    def pack(lang: str, chunks: list[pa.DictionaryArray]) -> Iterator[dict]:
        vocabulary, suffixes, counts = counted_suffixes(chunks, max_words)
        hashes = np.fromiter(map(crc32, vocabulary.to_pylist()), dtype=np.int64, count=len(vocabulary))
        part = (hashes[suffixes[0]] * 31 + hashes[suffixes[1]]) % groups.get(lang, 1)
        order = np.argsort(part, kind="stable")
        part, suffixes, counts = part[order], suffixes[:, order], counts[order]
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for start, stop in zip(edges[:-1], edges[1:]):
            codes = [pa.array(column[start:stop]).dictionary_encode() for column in suffixes]
            words = [pa.DictionaryArray.from_arrays(c.indices, vocabulary.take(c.dictionary)) for c in codes]
            batch = pa.RecordBatch.from_arrays([*words, pa.array(counts[start:stop])], [*map(str, range(max_words)), "count"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)
            yield {"lang": lang, "part": int(part[start]), "suffixes": sink.getvalue().to_pybytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loose, chunks, sizes, held = defaultdict(list), defaultdict(list), Counter(), 0

        def packed(lang: str) -> Iterator[pa.RecordBatch]:
            for row in pack(lang, [*chunks.pop(lang, []), encoded_words(loose.pop(lang, []))]):
                yield pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = words_and_ends(text.as_py())
                if len(tokens) == tokens.count(END):
                    continue
                loose[lang] += tokens
                sizes[lang] += len(tokens)
                held += len(tokens)
                if len(loose[lang]) >= CHUNK_WORDS:
                    chunks[lang].append(encoded_words(loose.pop(lang)))
                if held >= BLOCK_WORDS:
                    largest = max(sizes, key=sizes.get)
                    held -= sizes.pop(largest)
                    yield from packed(largest)
        for lang in sizes:
            yield from packed(lang)

    schema = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("suffixes", pa.binary())])
    rows = docs.select(_language(lang_col), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "lang string, part long, suffixes binary")


def phrase_counts(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT
) -> DataFrame:
    """``lang, phrase, count`` of all phrases that occur at least ``min_count`` times, single words included.

    A row without a phrase for each group adds up to the number of all words of its language.
    """
    sizes = docs.groupBy(_language(lang_col)).agg(F.sum(F.octet_length(text_col)).alias("size"))
    groups = {lang: 1 + size // GROUP_BYTES for lang, size in sizes.where(F.col("size") >= GROUP_BYTES).collect()}

    def count(table: pa.Table) -> pa.Table:
        parts = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in table.column("suffixes")]
        whole = pa.concat_tables(parts).unify_dictionaries()
        words = [whole.column(i) for i in range(max_words)]
        columns = [np.concatenate([chunk.indices.to_numpy() for chunk in column.chunks]) for column in words]
        names = [column.chunk(0).dictionary for column in words]
        counts = whole.column("count").to_numpy()
        ends = [pc.index(known, pa.scalar(END, pa.binary())).as_py() for known in names]
        phrases, found = [None], [int(counts[columns[1] == ends[1]].sum())]
        for suffix, depth, total in frequent_parts(columns, counts, min_count):
            codes = [column[suffix] for column in columns[:depth]]
            alone = depth == 2 and codes[1] == ends[1]
            if alone or depth > 1 and codes[-1] != ends[depth - 1]:
                phrases.append(b" ".join(names[i][int(code)].as_py() for i, code in enumerate(codes[: 1 if alone else depth])))
                found.append(total)
        lang = pa.array([table.column("lang")[0].as_py()] * len(found), pa.string())
        return pa.table([lang, pa.array(phrases, pa.binary()), pa.array(found, pa.int64())], ["lang", "phrase", "count"])

    packed = _packed_suffixes(docs, text_col, lang_col, max_words, groups)
    counted = packed.groupBy("lang", "part").applyInArrow(count, "lang string, phrase binary, count long")
    return counted.withColumn("phrase", F.col("phrase").cast("string"))


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's phrases that hold together best.

    A phrase of two to ``max_words`` words (at least two) with ``a`` occurrences is cut in two where its parts,
    with ``l`` and ``r`` occurrences, bind it least; the score is a million times ``a * a / (l * r)``, rounded down. Phrases
    inside a longer one that makes up ``covered_percent`` of their occurrences are left out. ``n`` counts all
    words of the language. A null language is ``und``; null and empty texts have no words. Repeated rows count
    each time, other columns are not read, and an empty table gives an empty result.
    """
    counted = materialize(phrase_counts(docs, text_col, lang_col, max_words, min_count))
    totals = counted.where("phrase IS NULL").groupBy("lang").agg(F.sum("count").alias("n"))
    known = counted.where("phrase IS NOT NULL").withColumn("words", F.split("phrase", " "))
    phrases = known.where(F.size("words") > 1)
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "k",
        joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"),
    )
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    both = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    # Products of counts pass 64 bits; decimals of 38 digits hold them whole.
    score = F.expr(f"CAST({SCALE} AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * a) div (CAST(l AS DECIMAL(18,0)) * r)")
    best = both.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    # Inner phrases by start and length; the whole phrase itself is none of them.
    inner = phrases.where(F.size("words") > 2).select(
        "lang", "count", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    )
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    covering = inner.groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer"))
    free = best.join(covering, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("cut.a"), F.lit(True))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of every language in the documents."""
    return collocations(read_table(spark, folder, "documents").select("text", "lang"))
