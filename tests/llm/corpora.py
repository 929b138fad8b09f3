"""Small corpora made up for the tests."""

from __future__ import annotations

import random

WORDS = {
    "en": "the of and river stone window garden letter morning river bridge table winter summer market little under water".split(),
    "fr": "le la des maison fenêtre jardin lettre matin rivière pont marché petit sous eau été hiver bouteille chaise".split(),
}
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, words string"


def prose(seed: int, size: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + ("" if pick.random() < 0.5 else pick.choice("abcdefgh")) for _ in range(size))


def odd_rows() -> list[tuple]:
    """NULLs in every column, empty and blank texts, a repeated row, a very long text and columns with other operators' names."""
    texts = [None, "", " \n\t ", "one", "?!", "É", prose(1, 40), prose(1, 40), prose(2, 60_000), "the of and", "a\r\nb\x00c"]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", None, 1.5, "x") for i, t in enumerate(texts)]
    return [*rows, rows[6]]


def frame(spark, rows):
    """Documents from (doc_id, text) or full rows."""
    return spark.createDataFrame([r if len(r) > 2 else (*r, "en", "s", 0, 0.0, "") for r in rows], DOCS)
