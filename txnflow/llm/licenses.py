"""Licence texts and notices in documents, found by the digest of their normal form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.text import text_key
from txnflow.sources.tables import read_table

MAX_BROADCAST_TEXTS = 100_000

# Spellings that count as the same word.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "acknowledgement": "acknowledgment",
}

MIT_TEXT = """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TEXT = """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Headings that may stand above a text.
TITLES = {
    "MIT": ("The MIT License", "The MIT License (MIT)"),
    "ISC": ("The ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'),
    "Zlib": ("zlib License", "The zlib License"),
}

# Short texts and the notices that stand for a licence, by SPDX identifier.
NOTICES = {
    "MIT": (MIT_TEXT, MIT_TEXT.partition("\n")[2], "Released under the MIT License.", "Licensed under the MIT License."),
    "ISC": (ISC_TEXT, ISC_TEXT.partition("\n")[2], "Licensed under the ISC License."),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
}


def published_texts() -> dict[str, list[str]]:
    """The texts and standard headers in ``license_texts``, by the identifier before ``_`` in the file name."""
    found: dict[str, list[str]] = {"MIT": [MIT_TEXT.partition("\n")[2]], "ISC": [ISC_TEXT.partition("\n")[2]]}
    for file in resources.files("txnflow.llm").joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt").partition("_")[0], []).append(file.read_text("utf-8"))
    return {name: texts + [f"{title}\n{text}" for title in TITLES.get(name, ()) for text in texts] for name, texts in found.items()}


PUBLISHED = published_texts()
KNOWN_TEXTS = {name: (*NOTICES.get(name, ()), *PUBLISHED.get(name, ())) for name in sorted({*NOTICES, *PUBLISHED})}

# A line that states a copyright: a sign, year or placeholder after the word, or the name of a holder.
# Wrapped sentences also begin lines with "copyright notice" or "COPYRIGHT HOLDERS"; those stay.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}©\n]*(?:©|\(c\)[ \t]*\d|copyright[ \t:,]*(?:©|\(c\)|\d|[\[<{])"
    r"|(?-i:Copyright[ \t]+(?!Notice|Holder|Owner|Licen[sc]e|Law)(?:by[ \t]+|the[ \t]+)?\p{Lu})"
    r"|all rights reserved[^\p{L}\p{N}\n]*$)[^\n]*$"
)
# Every such line holds one of these; other texts are spared the search.
COPYRIGHT_MARKS = ("copyright", "©", "(c)", "all rights reserved")


def normal_form(text: Column) -> Column:
    """``text`` in lower case without copyright lines and punctuation, its spellings made alike."""
    lowered = F.lower(text)
    stated = reduce(or_, (lowered.contains(mark) for mark in COPYRIGHT_MARKS))
    plain = F.when(stated, F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))).otherwise(lowered)
    plain = F.replace(plain, F.lit("https:"), F.lit("http:"))
    plain = F.btrim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    words = F.split(plain, " ")
    alike = F.create_map(*(F.lit(x) for pair in SPELLINGS.items() for x in pair))
    changed = F.array_join(F.transform(words, lambda w: F.coalesce(F.element_at(alike, w), w)), " ")
    return F.when(plain.rlike("|".join(SPELLINGS)), changed).otherwise(plain)


def find_licenses(
    docs: DataFrame,
    known: Mapping[str, Sequence[str]] = KNOWN_TEXTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, key, license, notices``: the licence that a whole document is, and the sorted licences
    whose text or notice is a whole line of it.

    Null, empty and wordless texts match nothing. Rows equal in id and text give one row. Where
    ``known`` lists one text under two names, the first in order counts.
    """
    spark = docs.sparkSession
    rows = [(name, text) for name, texts in known.items() for text in texts]
    digests = (
        spark.createDataFrame(rows, "license string, text string")
        .select("license", F.sha2(normal_form(F.col("text")).cast("binary"), 256).alias("digest"))
        .groupBy("digest")
        .agg(F.min("license").alias("license"))
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(
        F.col(id_col).alias("id"),
        text_key(F.col(text_col)).alias("key"),
        F.posexplode(F.concat(F.array(text), F.split(text, "\n"))).alias("place", "part"),
    ).select("id", "key", "place", F.sha2(normal_form(F.col("part")).cast("binary"), 256).alias("digest"))
    small = F.broadcast(digests) if len(rows) <= MAX_BROADCAST_TEXTS else digests
    return (
        parts.join(small, "digest", "left")
        .groupBy("id", "key")
        .agg(
            F.min(F.when(F.col("place") == 0, F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(F.when(F.col("place") > 0, F.col("license")))).alias("notices"),
        )
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence each document is, if any, and the licences named by notices in it."""
    return find_licenses(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "license", "notices", F.size("notices").cast("long").alias("n_notices")
    )
