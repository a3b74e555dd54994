import random
import re

import numpy as np

from tests.llm.samples import odd_documents, odd_texts
from txnflow.llm.fm_index import FMIndex
from txnflow.llm.substring_dedup import drop_repeated_passages, word_codes


def expected(texts):
    seen, result = {}, {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for i, words in enumerate(split):
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        result[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone).encode())
    return result


def result(docs):
    return {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in drop_repeated_passages(docs).collect()}


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    for size in (2, 3, 9, 70):
        text = np.append(rng.integers(1, size, 700), 0)
        index = FMIndex(text, size, 6)
        patterns = np.array([text[i : i + 6] for i in range(695)] + rng.integers(1, size, (50, 6)).tolist())
        for pattern, low, high in zip(patterns, *index.search(patterns)):
            places = [i for i in range(695) if (text[i : i + 6] == pattern).all()]
            assert sorted(index.places[low:high]) == places


def test_matches_a_direct_search(spark):
    rng = random.Random(11)
    texts = odd_texts()
    pool = [f"v{i}" for i in range(3000)]
    passages = [" ".join(rng.choice(pool) for _ in range(rng.randrange(11, 60))) for _ in range(15)]
    for _ in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choice(pool) for _ in range(25)) for _ in range(5)]
        texts.append("\n".join(parts))
    texts += texts[::4]
    assert result(odd_documents(spark, texts)) == expected(texts)


def test_rows_that_share_an_id_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(3, text), (3, text), (None, "x"), (4, text + " end")], "doc_id long, text string")
    rows = sorted((r.doc_id or -1, r.n_removed, bytes(r.kept)) for r in drop_repeated_passages(docs).collect())
    assert rows == [(-1, 0, b"x"), (3, 0, text.encode()), (3, 0, text.encode()), (4, 20, b"end")]


def test_empty_table(spark):
    assert result(odd_documents(spark, [])) == {}


def test_search_gives_up_patterns_that_are_too_rare():
    text = np.array([1, 2, 3, 1, 2, 4, 0])
    low, high = FMIndex(text, 5, 2).search(np.array([[1, 2], [2, 3], [4, 4]]), least=2)
    assert (high - low).tolist() == [2, 0, 0]


def test_word_codes_depend_on_the_word_alone():
    words = ["a", "b", "ab", "ba", "aa", "\x00", "\x00\x00", "é", "\u2003", "x" * 200_000, *(f"w{i}" for i in range(40_000))]
    codes = word_codes(" \t".join(words).encode())
    assert len(set(codes.tolist())) == len(words)
    shuffled = random.Random(3).sample(range(len(words)), len(words))
    again = word_codes(("\n" + "\r\n ".join(words[i] for i in shuffled) + " ").encode())
    assert (again == codes[shuffled]).all()
    assert not len(word_codes(b"")) and not len(word_codes(b" \n "))


def test_words_that_agree_in_half_of_their_hash_are_different(spark):
    # Among 300,000 made-up words some pairs have equal low halves of their hashes.
    words = [f"n{i}" for i in range(300_000)]
    low = word_codes(" ".join(words).encode()) & np.uint64(0xFFFFFFFF)
    order = np.argsort(low, kind="stable")
    at = np.flatnonzero(low[order][1:] == low[order][:-1])
    pairs = [(words[order[i]], words[order[i + 1]]) for i in at]
    assert pairs
    template = [f"t{i}" for i in range(12)]
    texts = [" ".join([*template[:6], word, *template[6:]]) for pair in pairs for word in pair]
    assert result(odd_documents(spark, texts)) == expected(texts)
