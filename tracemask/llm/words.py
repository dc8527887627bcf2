"""Words and word shingles of whole texts as 64-bit hashes, in numpy.

A word is a run of letters or digits in lower case; everything else separates
words. All texts of a batch are hashed together, so the cost per character is
a few array operations and no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
BATCH_CHARS = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For each code point its lower-case form, or 0 if it is no letter or digit."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalnum():
            table[point] = ord(char.lower()[0])
    return table


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_batches(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """The texts in order, in lists of about BATCH_CHARS characters; null
    counts as the empty text. A longer text makes a list of its own size."""
    batch: list[str] = []
    chars = 0
    for text in texts:
        batch.append(text if isinstance(text, str) else "")
        chars += len(batch[-1]) + 1
        if chars >= BATCH_CHARS:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points, each text followed by a zero, and where each text starts."""
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return points, np.concatenate(([0], np.cumsum(lengths + 1)))


def word_hashes(texts: Sequence[str], letters_read: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in order, and the offsets that cut them by text.

    With ``letters_read``, only so many letters from the start of a word count.
    """
    points, starts = code_points(texts)
    letters = _lower_letters()[points]
    edges = np.flatnonzero(np.diff(letters != 0, prepend=False, append=False))
    begin, end = edges[0::2], edges[1::2]
    if letters_read is not None:
        end = np.minimum(end, begin + letters_read)
    power, inverse = _powers(1 << max(20, int(len(points)).bit_length()))
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(letters * power[:len(points)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin]), np.searchsorted(begin, starts)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and their offsets.

    A text of fewer words gives one shingle of all its words; a text without
    words gives none.
    """
    counts = np.diff(offsets)
    last = np.repeat(offsets[1:], counts)
    index = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    factor = 1
    for step in range(size):
        term = padded[step:step + len(words)] * np.uint64(factor)
        total += np.where(index + step < last, term, np.uint64(0))
        factor = factor * _BASE & _MASK
    kept = (index + size <= last) | (index == np.repeat(offsets[:-1], counts))
    many = np.maximum(counts - size + 1, np.minimum(counts, 1))
    return mix(total[kept]), np.concatenate(([0], np.cumsum(many)))


def shingles_by_text(texts: Sequence[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The shingle hashes of each text, in text order."""
    for batch in text_batches(texts):
        hashes, offsets = shingle_hashes(*word_hashes(batch), size)
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            yield hashes[start:stop]
