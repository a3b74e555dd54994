import random
import re

from tests.llm.samples import odd_documents, odd_texts
from txnflow.llm.decontamination import contamination, phrase_matches, benchmark_phrases as phrases_of

ITEM_SCHEMA = "item_id long, text string"


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    own, hit, ids = words(text), set(), set()
    for item, phrase in items:
        terms = words(phrase)
        size = min(10, len(terms))
        for i in range(len(terms) - size + 1 if terms else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == terms[i : i + size]:
                    hit |= set(range(j, j + size))
                    ids.add(item)
    return len(own), len(hit), sorted(str(i) for i in ids if i is not None)


def result(spark, docs, items, **options):
    found = contamination(docs, spark.createDataFrame(items, ITEM_SCHEMA), **options)
    return {r.id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}


def test_hits_match_a_direct_search(spark):
    rng = random.Random(3)
    texts = [t for t in odd_texts(n=40) if not t or len(t) < 5000]
    whole = [w for t in texts for w in words(t)]
    items = [(None, "null id the cat"), (1, None), (2, ""), (3, "DOG x1"), (30, "the Ünder"), (3, "dog x1"), (4, "never seen words")]
    for i in range(10, 25):
        at = rng.randrange(len(whole) - 40)
        items.append((i, "; ".join(whole[at : at + rng.randrange(3, 40)]).upper()))
    assert result(spark, odd_documents(spark, texts), items) == {i: expected(t, items) for i, t in enumerate(texts)}


def test_phrases_in_several_blocks_and_near_matches(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    docs = odd_documents(spark, [text, "two one three four five six seven eight nine zero ten", "nothing here"])
    phrases = phrases_of(spark.createDataFrame([(1, text)], ITEM_SCHEMA))
    found = phrase_matches(docs, phrases, slack=3, per_block=1).where("start is not null").collect()
    assert {(r.id, r.start, r.end) for r in found if r.exact} == {(0, 0, 10), (0, 1, 11), (0, 2, 12)}
    assert {r.id for r in found if not r.exact} <= {0, 1} and any(r.id == 1 for r in found)
    assert phrase_matches(docs, phrases, per_block=1).where("start is null").count() == 3


def test_reordered_phrases_at_the_edges_of_a_document(spark):
    words = "one two three four five six seven eight nine ten".split()
    # "ten" is the rarest word; it moves to the front, one place early, and to the middle.
    texts = [["ten", *words[:9]], [*words[:8], "ten", "nine"], [*words[:4], "ten", *words[4:9]], words[:9], *[words[:9]] * 3]
    docs = odd_documents(spark, [" ".join(text) for text in texts])
    phrases = phrases_of(spark.createDataFrame([(1, " ".join(words))], ITEM_SCHEMA))
    found = phrase_matches(docs, phrases, slack=1).where("start is not null").collect()
    assert {r.id for r in found} == {0, 1, 2}
    assert all(not r.exact and 0 <= r.start < r.end <= r.n_words for r in found)


def test_empty_tables(spark):
    assert result(spark, odd_documents(spark, []), [(1, "a b")]) == {}
    assert result(spark, odd_documents(spark, ["a b"]), []) == {0: (2, 0, [])}
