"""Helpers for working through batches of texts with numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# ASCII white space, the only characters that separate words.
SPACES = " \t\n\v\f\r"


def pieces_of(texts: list[str], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges [i, j) of `texts` with at most `limit` characters each.

    A text longer than `limit` has a range of its own.
    """
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def code_points(text: str) -> np.ndarray:
    """The text's code points as an array."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
