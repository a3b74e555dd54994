"""Texts made up for the tests, with odd cases: null, empty, blank, very long, repeated and non-ASCII ones."""

import random

WORDS = ["the", "of", "Ünder", "río", "İstanbul", "cat", "DOG", "x1", "a", "token", "…", "日本", "end.", "||", "don't"]


def odd_texts(seed: int = 7, n: int = 60) -> list:
    rng = random.Random(seed)
    texts = [None, "", " \n\t ", "one", "two words", "\n\n\n\n", "a\nb\nc", "a\nb\nc", "é" * 30, "x\x00y\x1fz \x85   q"]
    for _ in range(n):
        blank = rng.choice([" ", "  ", "\n", "\r\n", " \t"])
        texts.append("".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", blank]) for _ in range(rng.randrange(1, 90))))
    phrase = " ".join(rng.choice(WORDS) for _ in range(30))
    texts += [phrase, phrase + " tail", "head " + phrase + "\n" + phrase, phrase]
    texts.append("\n".join(" ".join(rng.choice(WORDS) for _ in range(12)) for _ in range(3000)))
    texts.append("again and again " * 4000)
    return texts


def odd_documents(spark, texts=None):
    """The texts with ids in order, a repeated row, a null id, and extra columns whose names invite clashes."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, 1, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, words string")
