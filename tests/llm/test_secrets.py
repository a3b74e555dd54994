"""All credentials here are made up for the tests."""

import random
import re

from tests.llm.samples import odd_documents, odd_texts
from txnflow.llm.secrets import checksum, find_secrets, scan

BODY = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
PIECES = [
    "password", "PassWD", "secret", "token", "api_key", "APIkey", "apiKey", '"', "'", " ", "  ", ":", "=", "hunter2", "abc",
    "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef01234567", "İ", "ſecret", "toKen", "\n", "-_", "é",
]


def base(text):
    """The three base kinds by their plain patterns over the whole text."""
    assign = re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII)
    found = [(m.start(), m.end(), "assign") for m in assign if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[2])))


def test_base_kinds_match_their_patterns():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(40)))
        assert [s for s in find_secrets(text) if s[2] != "checked"] == base(text)


def test_checksums_decide():
    good = f"ghp_{BODY}{checksum(BODY)}"
    assert find_secrets(f"x {good} y") == [(2, 42, "checked")]
    assert find_secrets(f"x ghp_{BODY}zzzzzz y") == []
    assert [s[2] for s in find_secrets(f"token={good}")] == ["assign", "checked"]


def test_scan_handles_odd_rows(spark):
    texts = [*odd_texts(), "é password = hunter2hunter2", "x" * 200_000 + " secret:abcdefgh"]
    found = {r.id: [tuple(s) for s in r.spans] for r in scan(odd_documents(spark, texts)).collect()}
    assert found == {i: find_secrets(t or "") for i, t in enumerate(texts)}
    assert scan(odd_documents(spark, [])).count() == 0
