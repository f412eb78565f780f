"""Made-up texts."""

from __future__ import annotations

import random


def sentence(seed: int, n: int, words: int = 400) -> str:
    """``n`` made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}{draw.choice('abcdef')}" for _ in range(n))
