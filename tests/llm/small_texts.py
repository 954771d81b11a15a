"""Helpers of the corpus tests."""

from __future__ import annotations

import os
import random


def vocabulary(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def prose_of(rng: random.Random, n: int) -> str:
    """Made-up words, some of them far more frequent than others."""
    return " ".join(f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(n))
