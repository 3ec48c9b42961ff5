"""Made-up text for the tests of text jobs."""

from __future__ import annotations

import random


def sentence(rnd: random.Random, n: int) -> list[str]:
    """Invented words."""
    return ["".join(rnd.choices(["ka", "ro", "mi", "ten", "sul", "be", "ö"], k=rnd.randint(1, 4))) for _ in range(n)]
