import random
import re
from collections import Counter, defaultdict

import numpy as np

from tests.llm.samples import odd_texts
from txnflow.llm import collocations as c


def slow_collocations(rows, top, least=10):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if len(p) == 2 and any(p in (q[:2], q[1:]) and 2 * b >= a for q, b in candidates.items() if len(q) == 3):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def made_up_rows():
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(20_000)]
    texts = [" ".join(words[i : i + 50]) + rng.choice([".", " , x", ""]) for i in range(0, len(words), 50)]
    texts += ["Deep Sea Port"] * 12 + ["deep sea"] * 13 + ["sea\tport"] * 3 + odd_texts(n=30)
    return [(t, rng.choice(["en", "en", "fr", None, "und", ""])) for t in texts]


def test_matches_a_direct_count(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, phrase string")
    for top in (2000, 7):
        assert sorted(map(tuple, c.collocations(docs, top=top).collect())) == slow_collocations(rows, top)
    assert c.collocations(docs.where("n = 2")).count() == 0
    assert c.collocations(docs.where("text IS NULL")).count() == 0


def test_quicksort_finds_every_frequent_prefix(monkeypatch):
    monkeypatch.setattr(c, "SMALL_PART", 4)
    rng = np.random.default_rng(1)
    columns = [rng.geometric(0.3, 3000) for _ in range(3)]
    weights = rng.integers(1, 4, 3000)
    want = Counter()
    for *words, weight in zip(*columns, weights):
        for depth in (1, 2, 3):
            want[tuple(words[:depth])] += weight
    found = {tuple(x[at] for x in columns[:depth]): count for at, depth, count in c.frequent_parts(columns, weights, 10)}
    assert found == {p: n for p, n in want.items() if n >= 10}


def test_long_products_stay_exact(spark):
    score = "CAST(1000000 AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * a) div (CAST(l AS DECIMAL(18,0)) * r)"
    a, l, r = 3 * 10**12 + 7, 5 * 10**12 + 1, 4 * 10**12 + 9
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").selectExpr(f"{score} AS s").first()
    assert row.s == 10**6 * a * a // (l * r)


def test_small_languages_are_not_packed_into_the_groups_of_large_ones(spark):
    rows = [(" ".join(f"w{i}{j}" for j in range(40)), lang) for i in range(60) for lang in ("en", "fr", None)]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    packed = c._packed_suffixes(docs, "text", "lang", 3, {"en": 20})
    assert dict(Counter(r.lang for r in packed.select("lang").collect())) == {"en": 20, "fr": 1, "und": 1}


def test_words_in_several_chunks_count_as_one_text():
    words = [f"w{i % 7}".encode() for i in range(50)] + [c.END]
    whole, parts = ([c.encoded_words(words)], [c.encoded_words(words[:20]), c.encoded_words(words[20:])])

    def counted(chunks):
        vocabulary, suffixes, counts = c.counted_suffixes(chunks, 3)
        names = vocabulary.to_pylist()
        return {tuple(names[i] for i in suffix): n for *suffix, n in zip(*suffixes, counts)}

    assert counted(whole) == counted(parts)
    assert counted(parts)[b"w0", b"w1", b"w2"] == 7
