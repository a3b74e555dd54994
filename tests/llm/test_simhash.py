import random
import re

import pytest
import xxhash

from tests.llm.samples import odd_documents, odd_texts
from txnflow.llm.simhash import fingerprint, near_duplicates, near_links


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, bits):
    """Smallest position reachable from each value by steps of at most ``bits`` differing bits."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            root[i] = min(root[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= bits)
    return root


def test_fingerprints_and_groups_match_a_direct_count(spark):
    texts = odd_texts(n=40)
    found = {r.id: (r.fp & (1 << 64) - 1, r.component_id) for r in near_duplicates(odd_documents(spark, texts)).collect()}
    values = [slow_fingerprint(t) for t in texts]
    assert found == {i: pair for i, pair in enumerate(zip(values, groups(values, 2)))}


@pytest.mark.parametrize("bits", [1, 2])
def test_links_keep_exactly_the_reachable_groups(spark, bits):
    rng = random.Random(bits)
    values = [0, (1 << 64) - 1]
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(15):
            values.append(value)
            for _ in range(rng.randrange(1, 4)):
                value ^= 1 << rng.randrange(64)
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fp long"), bits).collect()
    place = {v: i for i, v in enumerate(signed)}
    root = list(range(len(values)))
    for _ in values:
        for a, b in links:
            low = min(root[place[a]], root[place[b]])
            root[place[a]] = root[place[b]] = low
    assert root == groups(values, bits)


def test_long_text_counts_whole(spark):
    text = " ".join(f"w{i % 997}" for i in range(70_000))
    assert fingerprint(text.encode()) & (1 << 64) - 1 == slow_fingerprint(text)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "same words here now"), (4, "same words here now"), (4, "same words here now")], "doc_id long, text string")
    assert sorted((r.id or -1, r.component_id) for r in near_duplicates(docs).collect()) == [(-1, 4), (4, 4), (4, 4)]
    assert near_duplicates(odd_documents(spark, [])).count() == 0
