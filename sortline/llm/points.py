"""Texts as arrays of code points, for NumPy steps inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Code points handled at once, so that arrays stay in the processor's cache; a longer
# text is handled alone.
CHUNK = 1 << 16


@lru_cache(maxsize=None)
def table(test: Callable[[str], bool]) -> np.ndarray:
    """``test`` of every code point, such as ``str.isalnum``; built once a worker."""
    return np.fromiter((test(chr(i)) for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in a row, and where each text starts (and the last one ends)."""
    ends = np.cumsum([0] + [len(t) for t in texts])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), ends


def chunks(values: Iterable[str | None], most: int = CHUNK) -> Iterator[tuple[int, list[str]]]:
    """The texts, null as empty, in runs of bounded length with the number of their first."""
    texts, first, size = [], 0, 0
    for i, value in enumerate(values):
        text = value or ""
        if texts and size + len(text) > most:
            yield first, texts
            texts, first, size = [], i, 0
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts


def column_texts(batch: pa.RecordBatch, name: str) -> Iterator[str | None]:
    return (value.as_py() for value in batch.column(name))
