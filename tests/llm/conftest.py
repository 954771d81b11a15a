"""Small documents, invented for these tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

FIELDS = "doc_id long, text string, lang string, word string, row long, id string"


def prose(rng: random.Random, n: int, words: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(words) for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 12, 60, 80, 200)]
    copies = [base[3], base[3] + " end", base[4] + "\n" + base[2], f"x {base[2][:90]} y", base[2].upper()]
    odd = [None, "", " \n\t ", "é", "日本語 テスト", "a\x00b", "Aa " * 3000, "<|endoftext|> don't ½", "x" * 5000, " nb sp", "...!"]
    return base + copies + odd + [prose(rng, 30) + "\n" + base[2] for _ in range(6)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts under rising ids, beside columns named like ones the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "w", 7, "z") for i, t in enumerate(texts)], FIELDS).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], FIELDS)
