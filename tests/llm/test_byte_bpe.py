import random

import pytest

from tests.llm.samples import odd_documents, odd_texts
from txnflow.llm.byte_bpe import decode, decode_documents, encode, encode_documents, encode_text, load_encoding, read_ranks


@pytest.mark.parametrize("leaf", [1, 5, 64])
def test_tree_equals_encoding_at_once(leaf):
    encoding, rng = load_encoding(read_ranks()), random.Random(leaf)
    texts = [t for t in odd_texts() if t and len(t) < 3000]
    texts += ["".join(rng.choice("ab 'st\n \x1c1é日.") for _ in range(rng.randrange(60))) for _ in range(400)]
    for text in texts:
        ids = encode(text, encoding, leaf)
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert decode(ids, encoding, leaf) == text.encode()


def test_documents_round_trip(spark):
    texts = [*odd_texts(), "x" * 100_000, " " * 50_000]
    ranks = read_ranks()
    found = {r.id: r for r in decode_documents(encode_documents(odd_documents(spark, texts), ranks), ranks).collect()}
    encoding = load_encoding(ranks)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].ids == encoding.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()


def test_empty_table(spark):
    assert encode_documents(odd_documents(spark, []), read_ranks()).count() == 0


def test_long_blanks_are_encoded_like_any_text():
    ranks = read_ranks()
    encoding = load_encoding(ranks)
    for blank in (" " * 30_000, " \n\t" * 10_000, "\x1c" * 12_000 + " " * 12_000):
        for text in (f"a{blank}b", f"{blank}1{blank}", f"x. {blank}\n", f"{blank}\r\n!"):
            assert encode_text(text, ranks, leaf=64).tolist() == encoding.encode_ordinary(text)
    text = "a" + " " * 1_000_000 + "b"
    assert encoding.decode(encode_text(text, ranks).tolist()) == text
