"""The best segmentations of texts into the pieces of a SentencePiece model.

All pieces that match somewhere in a text form a lattice. A forward pass gives the
best score up to each place; these scores are an exact heuristic for an A-star
search from the end back to the start, which meets complete segmentations in the
order of their scores. No piece crosses the start of a word, so the lattice falls
apart into words. The best segmentations of a text differ from its best one only in
the few words whose second best loses least, so only those words are searched, once.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.llm.code_book import CodeBook, expand
from tracemask.llm.words import code_points, text_batches

SEGMENTATIONS = 4
MODEL_FILE = "piece_bpe_32k.model"

_SPACE = "▁"
# Scores are whole numbers, so equal scores are exactly equal in any order of addition.
_UNIT = 1_000_000
NO_OTHER = 1 << 60
_NONE = -(1 << 60)
# Characters of words of one length that are searched at once.
_SEARCH_CHARS = 1 << 15
_WORDS = re.compile(r" *[^ ]+| +")

Path = tuple[int, tuple[int, ...]]
# ``length`` ids from ``start`` of the best segmentation on give way to ``ids``.
Change = dict[str, int | list[int]]
CHANGES = "array<array<struct<start: int, length: int, ids: array<int>>>>"


def changed_ids(ids: Sequence[int], changes: Sequence[Change]) -> list[int]:
    """The ids of another segmentation, from the best one's and its changes."""
    found, at = [], 0
    for change in changes:
        found += [*ids[at:change["start"]], *change["ids"]]
        at = change["start"] + change["length"]
    return [*found, *ids[at:]]


class PieceLattice:
    """Encodes and decodes with the pieces of a model file.

    Models whose scores only rank their pieces get the score of Zipf's law,
    minus the logarithm of the rank. Characters without a piece become the
    pieces of their UTF-8 bytes.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        own = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in own])
        if len(own) and (scores == np.round(scores)).all():
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 2.0) - np.log(np.log(len(own) + 2))
        self.pieces = {model.id_to_piece(i): ((i,), round(float(s) * _UNIT)) for i, s in zip(own, scores, strict=True)}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(model.get_piece_size()) if model.is_byte(i)}
        octets = {i: bytes([b]) for b, i in self.bytes.items()} | {i: p.replace(_SPACE, " ").encode() for p, ((i,), _) in self.pieces.items()}
        self.shown = [octets.get(i, b"") for i in range(model.get_piece_size())]
        self.octets, self.octet_starts = np.frombuffer(b"".join(self.shown), np.uint8), np.cumsum([0, *map(len, self.shown)])
        self.worst = round(float(scores.min()) * _UNIT) - _UNIT
        # Beginnings of pieces that are no pieces themselves lead to an empty entry.
        self.prefixes = {piece[:end]: () for piece in self.pieces for end in range(1, len(piece))} | self.pieces
        if any(_SPACE in piece.lstrip(_SPACE) for piece in self.pieces):
            raise ValueError("a piece of the model crosses the start of a word")

    def edges(self, word: str) -> list[list[tuple[int, tuple[int, ...], int]]]:
        """For each end in ``word``: start, ids and score of the pieces that end there."""
        # A literal word mark is no space, so it goes by its bytes.
        shown = word.replace(_SPACE, "\0").replace(" ", _SPACE)
        known = self.prefixes.get
        found: list[list[tuple[int, tuple[int, ...], int]]] = [[] for _ in range(len(word) + 1)]
        for start in range(len(word)):
            single = False
            for end in range(start + 1, len(word) + 1):
                piece = known(shown[start:end])
                if piece is None:
                    break
                if piece:
                    single = single or end == start + 1
                    found[end].append((start, piece[0], piece[1]))
            if not single:
                octets = tuple(self.bytes[b] for b in word[start].encode())
                found[start + 1].append((start, octets, self.worst * len(octets)))
        return found

    def best(self, word: str, count: int = SEGMENTATIONS) -> list[Path]:
        """The ``count`` best ``(score, ids)`` of ``word``, best first."""
        edges = self.edges(word)
        ahead = [0] * len(edges)
        for end in range(1, len(edges)):
            ahead[end] = max(ahead[start] + score for start, _, score in edges[end])
        found: list[Path] = []
        # The sum so far plus the forward score is exact; among equals the one nearest the start goes on.
        queue: list[tuple] = [(-ahead[-1], len(word), 0, 0, None)]
        made = 0
        while queue and len(found) < count:
            _, end, _, behind, path = heapq.heappop(queue)
            if not end:
                ids: list[int] = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for start, ids, score in edges[end]:
                made += 1
                heapq.heappush(queue, (-(ahead[start] + score + behind), start, made, behind + score, (ids, path)))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded as ``ids``."""
        return expand(self.octets, self.octet_starts, ids)[0].tobytes().decode(errors="replace")[1:]

    def same_text(self, ids: np.ndarray, changes: list[Change]) -> bool:
        """Whether ``ids`` give the same text after ``changes``: each must put the same bytes in place."""
        return all(b"".join(map(self.shown.__getitem__, ids[x["start"]:x["start"] + x["length"]].tolist()))
                   == b"".join(map(self.shown.__getitem__, x["ids"])) for x in changes)


class WordSearch:
    """The best segmentations of many words of one length, all at once."""

    def __init__(self, lattice: PieceLattice):
        self.lattice = lattice
        # The beginnings of pieces are the states of an automaton: state and character lead to a longer one.
        states = {prefix: state for state, prefix in enumerate(["", *lattice.prefixes])}
        moves = sorted((states[prefix[:-1]] << 21 | ord(prefix[-1]), state) for prefix, state in states.items() if prefix)
        self.moves, self.next = np.array(moves, np.int64).reshape(-1, 2).T.copy()
        self.piece, self.score = np.full(len(states), -1), np.full(len(states), _NONE)
        for prefix, entry in lattice.prefixes.items():
            if entry:
                (self.piece[states[prefix]],), self.score[states[prefix]] = entry
        self.longest = max(map(len, lattice.pieces), default=1)

    def _edges(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and piece of every edge, by ``(start, length - 1, word)``. A
        character that is no piece has an edge without piece, for its bytes."""
        size, count = points.shape
        scores = np.full((size, min(self.longest, size), count), _NONE)
        pieces = np.full(scores.shape, -1, np.int32)
        # A literal word mark is no space, so it goes by its bytes.
        shown = np.where(points == ord(_SPACE), 0, np.where(points == ord(" "), ord(_SPACE), points)).astype(np.int64)
        start, word = (x.ravel() for x in np.indices(points.shape))
        state = np.zeros(len(start), np.int64)
        for length in range(scores.shape[1]):
            inside = start + length < size
            start, word, state = start[inside], word[inside], state[inside]
            move = state << 21 | shown[start + length, word]
            at = np.minimum(np.searchsorted(self.moves, move), len(self.moves) - 1)
            known = self.moves[at] == move
            start, word, state = start[known], word[known], self.next[at[known]]
            scores[start, length, word], pieces[start, length, word] = self.score[state], self.piece[state]
        octets = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        scores[:, 0] = np.where(pieces[:, 0] < 0, self.lattice.worst * octets, scores[:, 0])
        return scores, pieces

    def first(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the best segmentation of every word in order and how many each
        has, its score, and how much the second best loses (NO_OTHER if there is none).

        The second best is the best path through an edge that the best one lacks.
        Among equal scores the longest last piece wins.
        """
        size, count = len(words[0]), len(words)
        points = code_points(words)[0].reshape(count, size + 1)[:, :size].T
        scores, pieces = self._edges(points)
        longest, lanes = scores.shape[1], np.arange(count)
        ahead, chosen = np.zeros((size + 1, count), np.int64), np.zeros((size + 1, count), np.int64)
        for end in range(1, size + 1):
            starts = np.arange(max(0, end - longest), end)
            sums = scores[starts, end - starts - 1] + ahead[starts]
            top = sums.argmax(axis=0)
            ahead[end], chosen[end] = sums[top, lanes], len(starts) - top
        taken, place = np.zeros((size, count), np.int64), np.full(count, size)
        for end in range(size, 0, -1):
            here = np.flatnonzero(place == end)
            place[here] -= chosen[end, here]
            taken[place[here], here] = chosen[end, here]
        behind, other = np.zeros((size + 1, count), np.int64), np.full(count, _NONE)
        for start in range(size - 1, -1, -1):
            reach = min(longest, size - start)
            sums = scores[start, :reach] + behind[start + 1:start + 1 + reach]
            behind[start] = sums.max(axis=0)
            here = np.flatnonzero(taken[start])
            sums[taken[start, here] - 1, here] = _NONE
            other = np.maximum(other, sums.max(axis=0) + ahead[start])
        word, start = np.nonzero(taken.T)
        ids, counts = self._ids(pieces[start, taken[start, word] - 1, word], points[start, word])
        many = np.bincount(word, counts, count).astype(np.int64)
        return ids, many, ahead[size], np.where(other < _NONE // 2, NO_OTHER, ahead[size] - other)

    def _ids(self, pieces: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of edges in order, and how many each has."""
        bare = pieces < 0
        chars, which = np.unique(points[bare], return_inverse=True)
        octets = [[self.lattice.bytes[b] for b in chr(char).encode()] for char in chars]
        starts = np.concatenate((np.arange(self.piece.max(initial=-1) + 2), np.zeros(len(chars), np.int64)))
        single = len(starts) - len(chars) - 1
        starts[single + 1:] = single + np.cumsum([len(x) for x in octets], dtype=np.int64)
        values = np.concatenate((np.arange(single), [x for part in octets for x in part])).astype(np.int32)
        places = pieces.astype(np.int64)
        places[bare] = single + which
        return expand(values, starts, places)


class TextEncoder:
    """Best segmentations of whole texts from those of their words."""

    def __init__(self, lattice: PieceLattice, count: int = SEGMENTATIONS):
        self.lattice, self.count = lattice, count
        self.search = WordSearch(lattice)
        self.book = CodeBook(self._add)
        self._forget()

    def _forget(self) -> None:
        self.words: list[str] = []
        self.paths: dict[int, list[Path]] = {}
        self.scores, self.losses = np.empty(0, np.int64), np.empty(0, np.int64)

    def _add(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.book.places:
            self._forget()
        found = []
        for size, group in groupby(words, len):
            same, step = [f" {word}" for word in group], _SEARCH_CHARS // (size + 1) + 1
            found.extend(self.search.first(same[at:at + step]) for at in range(0, len(same), step))
        ids, counts, scores, losses = map(np.concatenate, zip(*found, strict=True))
        self.words.extend(words)
        self.scores, self.losses = np.concatenate((self.scores, scores)), np.concatenate((self.losses, losses))
        return ids, counts

    def _paths(self, place: int) -> list[Path]:
        if place not in self.paths:
            self.paths[place] = self.lattice.best(f" {self.words[place]}", self.count)
        return self.paths[place]

    def _alternatives(self, places: np.ndarray) -> list[tuple[int, dict[int, int]]]:
        """Loss against the best, and the words that differ with their choice."""
        losses = self.losses[places]
        keep = min(self.count - 1, len(losses))
        few = np.argpartition(losses, keep - 1)[:keep] if keep else []
        ranked: list[tuple[int, dict[int, int]]] = [(0, {})]
        for at in sorted(int(x) for x in few):
            paths = self._paths(int(places[at]))
            options = [(loss + paths[0][0] - path[0], changed | ({at: i} if i else {})) for loss, changed in ranked for i, path in enumerate(paths)]
            ranked = heapq.nsmallest(self.count, options, key=lambda x: x[0])
        return ranked

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, list[float], list[list[Change]]]]:
        """For each text the ids of its best segmentation, and the score and the
        changes of each of its best segmentations, in text order."""
        # Every word begins with the space before it, and the text gets one in front; the book leaves that space out.
        split = [[x[1:] for x in _WORDS.findall(f" {text}")] if "  " in text or not text.strip(" ") or " " in (text[0], text[-1])
                 else text.split(" ") for text in texts]
        split = [part if text else [] for part, text in zip(split, texts, strict=True)]
        places = self.book.look_up([word for part in split for word in part])
        ids, counts = self.book.expand(places)
        ends = np.concatenate(([0], np.cumsum(counts)))
        at = 0
        for part in split:
            own = places[at:at + len(part)]
            best = ids[ends[at]:ends[at + len(part)]]
            score = int(self.scores[own].sum())
            ranked = self._alternatives(own)
            changes = [[{"start": int(ends[at + i] - ends[at]), "length": int(counts[at + i]), "ids": list(self._paths(int(own[i]))[j][1])}
                        for i, j in sorted(changed.items())] for _, changed in ranked]
            yield best, [(score - loss) / _UNIT for loss, _ in ranked], changes
            at += len(part)


@lru_cache(maxsize=1)
def _encoder(path: str, count: int) -> TextEncoder:
    return TextEncoder(PieceLattice(path), count)


def _segmenter(path: str, count: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(path, count)
        for rows in batches:
            done = 0
            for texts in text_batches(rows["body"]):
                found = list(encoder.encode(texts))
                whole = [encoder.lattice.decode(ids) == text and all(encoder.lattice.same_text(ids, x) for x in changes)
                         for (ids, _, changes), text in zip(found, texts, strict=True)]
                sizes = [[len(ids) + sum(len(x["ids"]) - x["length"] for x in other) for other in changes] for ids, _, changes in found]
                yield rows.iloc[done:done + len(texts)].drop(columns="body").assign(
                    ids=[x[0] for x in found], scores=[x[1] for x in found], pieces=sizes, changes=[x[2] for x in found], decodes=whole)
                done += len(texts)
    return run


def segment_texts(docs: DataFrame, keep: list[str], model: str, count: int = SEGMENTATIONS, text: str = "text") -> DataFrame:
    """``keep`` columns of every row with its ``count`` best segmentations.

    ``ids`` is the best one, ``scores`` and ``pieces`` are the score and the length
    of each, best first. ``changes`` has what each one changes in ``ids``, nothing
    for the best; ``changed_ids`` puts them together. ``decodes`` tells that all
    of them give back the text exactly. Null text counts as empty, which has no ids and one segmentation.
    Texts with fewer segmentations list fewer. Repeated rows give equal results;
    an empty table gives no rows. ``model`` is a model file that every machine has.
    """
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("body")).mapInPandas(
        _segmenter(model, count), f"{schema}, ids array<int>, scores array<double>, pieces array<int>, changes {CHANGES}, decodes boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best segmentations of every document with the model in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return segment_texts(docs, ["doc_id"], os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
