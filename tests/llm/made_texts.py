"""Texts made up for the tests."""

import random


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """Words made up for the tests."""
    r = random.Random(seed)
    return " ".join("".join(random.Random(r.randrange(vocabulary)).choices("abcdeéß", k=6)) for _ in range(n))


def changed(text: str, seed: int, share: float) -> str:
    """The text with a share of its words replaced."""
    r = random.Random(seed)
    return " ".join(f"new{r.randrange(10**6)}" if r.random() < share else w for w in text.split(" "))
