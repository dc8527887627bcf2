"""Codes of repeated words, encoded once and then looked up in numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Words that a book keeps, at about 0.3 KB each with what is known of them; a fuller one starts anew before the next batch.
BOOK_WORDS = 250_000


def expand(values: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` at ``places`` in order, cut by ``starts``, and the length of each."""
    counts = np.diff(starts)[places]
    shift = starts[places] - np.cumsum(counts) + counts
    return values[np.repeat(shift, counts) + np.arange(counts.sum())], counts


class CodeBook:
    """Remembers the ids that ``encode`` gives for each word.

    ``encode`` gets new words, shorter ones first, and returns all their ids in
    order and how many each word has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The place of each word in the book."""
        if len(self.places) > BOOK_WORDS:
            self.clear()
        fresh = sorted(set(words) - self.places.keys(), key=len)
        if fresh:
            ids, counts = self.encode(fresh)
            self.places.update(zip(fresh, range(len(self.places), len(self.places) + len(fresh)), strict=True))
            self.ids = np.concatenate((self.ids, ids))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def expand(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words at ``places`` in order, and how many each has."""
        return expand(self.ids, self.starts, places)
