import random
import re

from tests.llm.samples import odd_documents, odd_texts
from txnflow.llm.minhash import similar_documents


def slow_set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def slow_components(texts):
    sets = [slow_set(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def edited_copies(seed, n_families=6, n_copies=60):
    """Families of texts that drift apart word by word, so similarities lie on both sides of the limit."""
    rng = random.Random(seed)
    texts = []
    for family in range(n_families):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([8, 60, 150, 400]))]
        for _ in range(n_copies):
            source = words if rng.random() < 0.7 else texts[-1].split() if texts else words
            copy = list(source)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def found(spark, texts):
    return {r.id: (r.n_shingles, r.component_id) for r in similar_documents(odd_documents(spark, texts)).collect()}


def test_odd_texts_match_a_comparison_of_all_pairs(spark):
    texts = odd_texts(n=30)
    assert found(spark, texts) == slow_components(texts)


def test_edited_copies_match_a_comparison_of_all_pairs(spark):
    texts = edited_copies(3)
    want = slow_components(texts)
    assert found(spark, texts) == want
    assert 6 < len({component for _, component in want.values()}) < len(texts)


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "the same five words here"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (4, "other"), (None, None)], "doc_id long, text string")
    rows = sorted((r.id or -1, r.n_shingles, r.component_id or -1) for r in similar_documents(docs).collect())
    assert rows == [(-1, 0, -1), (-1, 3, 4), (4, 1, 4), (4, 3, 4), (4, 3, 4)]
    assert similar_documents(odd_documents(spark, [])).count() == 0
