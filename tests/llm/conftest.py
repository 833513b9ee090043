"""Documents made up for the tests, with nulls, repeats and clashing columns."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu", "me") for b in ("lan", "dor", "vis", "pek") for c in ("a", "o", "im", "es", "un")]


def prose(seed: int, words: int, line: int = 12) -> str:
    rnd = random.Random(seed)
    parts = [rnd.choice(WORDS) + str(rnd.randrange(50)) * (rnd.random() < 0.3) for _ in range(words)]
    return "\n".join(" ".join(parts[k : k + line]) for k in range(0, words, line))


@pytest.fixture(scope="session")
def make_prose():
    return prose


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, a null id, a repeated row, copies, near copies, one long text."""
    base = prose(1, 60)
    near = base.replace(base.split()[30], "changed", 1)
    rows = [(0, base), (1, near), (2, base), (3, None), (4, ""), (5, "one"), (6, prose(2, 9000)), (7, prose(3, 40)), (7, prose(3, 40)),
            (None, prose(4, 30)), (8, "same words here " * 90)]
    rows = [(i, t, "en", None if i == 5 else f"s{(i or 0) % 3}", len(t or ""), "x", 1) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string, id int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
