"""Languages of documents by a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with language probabilities; a document's
probabilities are their mean over the bytes of letters. Texts are read whole, in
windows of 64 bytes that run side by side, so each step is a few array operations
over thousands of windows. It is trained in numpy by backpropagation through time
on a bounded sample of labelled passages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.llm.words import text_batches

WINDOW = 64
UNITS = 8
# Passages of PASSAGE_CHARS that training takes from the documents of each language.
TRAINING_PASSAGES = 600
PASSAGE_CHARS = 300
STEPS = 400
BATCH = 128
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_IS_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_IS_DIGIT = np.array([chr(b) in "0123456789" for b in range(256)])
# A byte that is rarer than this in the training passages counts as never learned.
LEAST_SHARE = 1e-5


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as columns of WINDOW bytes padded with zeros, and
    the number of the text that each column belongs to."""
    encoded = [text.encode() for text in texts]
    sizes = np.array([-(-len(x) // WINDOW) for x in encoded], np.int64)
    padded = b"".join(x.ljust(int(n) * WINDOW, b"\0") for x, n in zip(encoded, sizes, strict=True))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T.copy(), np.repeat(np.arange(len(texts)), sizes)


class ByteGru:
    """Two gated recurrent layers, one for each direction, and a softmax on both."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        self.learned = np.ones(256, bool)
        self.weights = {}
        for way in ("forward", "backward"):
            self.weights[f"{way}_bytes"] = rng.normal(0, 0.3, (3 * units, 256)).astype(np.float32)
            self.weights[f"{way}_state"] = rng.normal(0, 0.3, (3 * units, units)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, (len(languages), 2 * units + 1)).astype(np.float32)

    def _run(self, columns: np.ndarray, way: str, tape: list | None = None) -> np.ndarray:
        """States after each byte, ``(byte, unit, column)``; ``tape`` gets what training needs."""
        n, h = self.units, np.zeros((self.units, columns.shape[1]), np.float32)
        table, state = self.weights[f"{way}_bytes"], self.weights[f"{way}_state"]
        states = np.empty((len(columns), *h.shape), np.float32)
        for at in range(len(columns)) if way == "forward" else range(len(columns) - 1, -1, -1):
            given, kept = table[:, columns[at]], state @ h
            gates = given[:2 * n] + kept[:2 * n]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5  # the logistic function
            fresh = gates[n:] * kept[2 * n:]
            fresh += given[2 * n:]
            np.tanh(fresh, out=fresh)
            after = h - fresh
            after *= gates[:n]
            after += fresh
            if tape is not None:
                tape.append((at, h, gates, kept[2 * n:], fresh))
            states[at] = h = after
        return states

    def _chances(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Language probabilities at each byte, ``(byte, language, column)``."""
        n, out = self.units, self.weights["out"]
        chances = out[:, :n] @ forward
        chances += out[:, n:2 * n] @ backward
        chances += out[:, 2 * n:]
        np.exp(chances, out=chances)
        chances /= chances.sum(axis=1, keepdims=True)
        return chances

    def label(self, columns: np.ndarray) -> np.ndarray:
        """Language probabilities at each byte of each column."""
        return self._chances(self._run(columns, "forward"), self._run(columns, "backward"))

    def gradients(self, columns: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over the letters of ``columns``."""
        n, tapes = self.units, {"forward": [], "backward": []}
        states = {way: self._run(columns, way, tape) for way, tape in tapes.items()}
        error = self._chances(states["forward"], states["backward"])
        error[:, labels, np.arange(len(labels))] -= 1
        error *= (_IS_LETTER[columns] / max(1, _IS_LETTER[columns].sum()))[:, None, :].astype(np.float32)
        found = {"out": np.concatenate([np.einsum("tlb,tub->lu", error, states[way], optimize=True) for way in tapes]
                                       + [error.sum(axis=(0, 2))[:, None]], axis=1)}
        for i, (way, tape) in enumerate(tapes.items()):
            into = self.weights["out"][:, i * n:(i + 1) * n].T @ error
            state = self.weights[f"{way}_state"]
            by_byte, by_state = np.zeros((256, 3 * n), np.float32), np.zeros_like(state)
            back = np.zeros((n, len(labels)), np.float32)
            for at, h, gates, kept, fresh in reversed(tape):
                back = back + into[at]
                keep, reset = gates[:n], gates[n:]
                d_fresh = back * (1 - keep) * (1 - fresh * fresh)
                d_gates = np.concatenate((back * (h - fresh), d_fresh * kept)) * gates * (1 - gates)
                d_kept = np.concatenate((d_gates, d_fresh * reset))
                np.add.at(by_byte, columns[at], np.concatenate((d_gates, d_fresh)).T)
                by_state += d_kept @ h.T
                back = back * keep + state.T @ d_kept
            found[f"{way}_bytes"], found[f"{way}_state"] = by_byte.T, by_state
        return found

    def train(self, columns: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> None:
        """Adam steps over random batches of columns, languages equally often."""
        rng = np.random.default_rng(seed)
        self.learned = np.bincount(columns.ravel(), minlength=256) > LEAST_SHARE * columns.size
        pools = [np.flatnonzero(labels == x) for x in np.unique(labels)]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(pool, BATCH // len(pools) + 1) for pool in pools])
            rate = 0.03 * (1 - step / (steps + 1))
            for k, slope in self.gradients(columns[:, chosen], labels[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope * slope
                self.weights[k] = self.weights[k] - (rate * first[k] / (1 - 0.9**step)
                                                     / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def _telling(self, columns: np.ndarray) -> np.ndarray:
        """Letters that can tell a language: those of a script that was learned,
        and not beside a digit, as in keys."""
        telling = self.learned[columns]
        inner = (columns & 0xC0) == 0x80
        for at in range(1, len(columns)):  # the first byte of a character decides for the rest
            telling[at] = np.where(inner[at], telling[at - 1], telling[at])
        digits = _IS_DIGIT[columns]
        telling[1:] &= ~digits[:-1]
        telling[:-1] &= ~digits[1:]
        return telling & _IS_LETTER[columns]

    def pooled(self, texts: list[str]) -> np.ndarray:
        """Mean language probabilities over the letters of each text; letters
        that cannot tell a language add nothing to any."""
        sums, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        columns, owner = windows(texts)
        for at in range(0, columns.shape[1], 4096):
            part, of = columns[:, at:at + 4096], owner[at:at + 4096]
            mask = _IS_LETTER[part].astype(np.float32)
            chances = np.einsum("tlb,tb->lb", self.label(part), self._telling(part).astype(np.float32))
            letters += np.bincount(of, mask.sum(axis=0), len(texts))
            for i, weights in enumerate(chances):
                sums[:, i] += np.bincount(of, weights, len(texts))
        return sums / np.maximum(letters, 1)[:, None]


def train_on(docs: DataFrame, learn: Column, text: str = "text", language: str = "lang", key: str = "doc_id") -> ByteGru | None:
    """A network trained on the rows of ``docs`` where ``learn`` holds.

    Takes about TRAINING_PASSAGES passages of each language from random places
    in random documents. Returns None if no row has both text and language.
    """
    rows = docs.where(learn & F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("body"), F.col(key).cast("string").alias("name"))
    totals = {x["language"]: x["count"] for x in rows.groupBy("language").count().collect()}
    if not totals:
        return None
    share = F.create_map(*[F.lit(x) for name, n in totals.items() for x in (name, min(1.0, TRAINING_PASSAGES / n))])
    draw = F.pmod(F.xxhash64("name", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    start = F.pmod(F.xxhash64("name", F.lit("place")), F.greatest(F.lit(1), F.length("body") - PASSAGE_CHARS)) + 1
    sample = rows.where(draw < F.get(F.array(F.element_at(share, F.col("language"))), F.lit(0))).select(
        "language", F.substring(F.col("body"), start.cast("int"), F.lit(PASSAGE_CHARS)).alias("body"), "name")
    passages = sorted(sample.collect())
    model = ByteGru(sorted(totals))
    columns, owner = windows([x["body"] for x in passages])
    labels = np.array([model.languages.index(x["language"]) for x in passages], np.int64)[owner]
    if len(labels):
        model.train(columns, labels)
    return model


def _labeller(model: ByteGru | None) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            names, scores = [], []
            for texts in text_batches(rows.to_pylist()):
                chances = model.pooled(texts) if model else np.zeros((len(texts), 1))
                for text, chance in zip(texts, chances, strict=True):
                    known = bool(model and _LETTER.search(text))
                    names.append(model.languages[int(chance.argmax())] if known else UNKNOWN)
                    scores.append(float(min(1.0, chance.max())) if known else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])
    return run


def label_languages(docs: DataFrame, learn: Column, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row with ``lang_pred`` and ``score``.

    ``learn`` picks the rows to learn from. ``lang_pred`` is a language found
    there, or ``und`` for null texts, texts without a letter and where nothing could
    be learned. Letters of a script that was never learned tell nothing, so a text with
    no others gets a language with score 0. Repeated rows get equal labels; an empty
    table gives no rows.
    """
    # Only the text goes to Python. Called nondeterministic, the function runs once a row, also if its result is filtered.
    label = F.arrow_udf(_labeller(train_on(docs, learn)), "lang_pred string, score double").asNondeterministic()
    return docs.select(F.struct(*keep).alias("row"), label(text).alias("found")).select("row.*", "found.*")


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` a row belongs to, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = label_languages(docs, fold("doc_id", 5) != 0, ["doc_id"])
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
