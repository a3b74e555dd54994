"""Secrets in document texts: a keyword automaton first, patterns only at its hits, then checksums."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "checked")
ROWS_PER_BATCH = 500

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Tokens of code hosts and package registries end in the base-62 CRC-32 of their first 30 characters.
CHECKED = re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "password": ASSIGN, "passwd": ASSIGN, "secret": ASSIGN, "token": ASSIGN, "apikey": ASSIGN, "api_key": ASSIGN,
    "akia": ACCESS,
    "gho_": CHECKED, "ghp_": CHECKED, "ghs_": CHECKED, "ghu_": CHECKED, "ghr_": CHECKED, "npm_": CHECKED,
}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out


def _accepted(pattern: re.Pattern, match: re.Match) -> str | None:
    """The kind of a match, or None where its length or checksum is wrong."""
    if pattern is ASSIGN:
        return "assign" if len(match[1]) >= 6 else None
    if pattern is ACCESS:
        return "access" if len(match[0]) >= 20 else None
    return "checked" if checksum(match[1]) == match[2] else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, pattern in KEYWORDS.items():
        automaton.add_word(word, (len(word), pattern))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret in code points, by start and then by kind.

    Hexadecimal keys have no keyword and are found by their pattern alone. Matches of one kind do
    not overlap: the leftmost counts, even where it is then rejected.
    """
    # This one letter would become two in lower case and shift what follows.
    lowered = text.replace("İ", "i").lower()
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    free = {ASSIGN: 0, ACCESS: 0, CHECKED: 0}
    for end, (length, pattern) in _automaton().iter(lowered):
        start = end - length + 1
        if start >= free[pattern] and (match := pattern.match(text, start)):
            free[pattern] = match.end()
            if kind := _accepted(pattern, match):
                found.append((start, match.end(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans``: the secrets of every row's whole text as an array of (start, end, kind).

    Null and empty texts have none. Each row is scanned on its own, repeated ones as well.
    """
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [dict(zip(("start", "end", "kind"), span)) for span in find_secrets(text.as_py() or "")]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], ["id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, spans array<struct<start: int, end: int, kind: string>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return scan(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        *map(count, BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
