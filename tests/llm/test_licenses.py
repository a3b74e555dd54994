import textwrap
from pathlib import Path

from tests.llm.samples import odd_documents, odd_texts
from txnflow.llm import licenses
from txnflow.llm.licenses import ISC_TEXT, MIT_TEXT, find_licenses


def result(docs, **options):
    return {r.id: (r.license, r.notices) for r in find_licenses(docs, **options).collect()}


def test_whole_texts_and_notice_lines(spark):
    texts = [
        "Copyright (c) 2020 Someone\n\n" + MIT_TEXT.upper().replace("SUBLICENSE", "sublicence"),
        ISC_TEXT.partition("\n")[2].replace(",", " ,\n"),
        MIT_TEXT + "\nand one more condition",
        "LICENCED under the Apache License - version 2.0\nSome prose.\nReleased under the MIT licence",
        "We say it is licensed under CC BY 4.0. in a sentence",
        "Licensed under CC BY 4.0.",
    ]
    assert result(odd_documents(spark, texts)) == {
        0: ("MIT", []), 1: ("ISC", []), 2: (None, []), 3: (None, ["Apache-2.0", "MIT"]), 4: (None, []),
        5: ("CC-BY-4.0", ["CC-BY-4.0"]),
    }


def test_odd_rows_and_own_texts(spark):
    texts = odd_texts()
    assert result(odd_documents(spark, texts)) == {i: (None, []) for i in range(len(texts))}
    known = {"Z-own": ["Two; WORDS"], "A-own": ["two words"]}
    assert result(odd_documents(spark, texts), known=known)[4] == ("A-own", ["A-own"])
    assert result(odd_documents(spark, [])) == {}


ISC_AS_PUBLISHED = """Copyright Someone Else

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""" + ISC_TEXT.partition("all copies.")[2]


def test_only_copyright_statements_are_left_out(spark):
    body = MIT_TEXT.partition("\n")[2]
    heads = ["Copyright 2020 Someone", "(c) 2020 Someone", "Copyright © Someone", "COPYRIGHT (C) 2020 SOMEONE\nAll rights reserved."]
    texts = [ISC_AS_PUBLISHED, *(f"{head}\n{body}" for head in heads), *(textwrap.fill(body, width) for width in range(40, 90))]
    found = result(odd_documents(spark, texts))
    assert [found[i][0] for i in range(len(texts))] == ["ISC"] + ["MIT"] * (len(texts) - 1)


def test_published_texts_and_headers(spark):
    files = sorted(Path(licenses.__file__).with_name("license_texts").glob("*.txt"))
    names = [file.stem.partition("_")[0] for file in files]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(names)
    texts = [file.read_text().replace("[yyyy] [name of copyright owner]", "2020 Someone") for file in files]
    bsd = Path(licenses.__file__).with_name("license_texts").joinpath("BSD-3-Clause.txt").read_text()
    texts.append("BSD 3-Clause License\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n\n" + " ".join(bsd.split()))
    found = result(odd_documents(spark, texts))
    assert [found[i][0] for i in range(len(texts))] == [*names, "BSD-3-Clause"]
