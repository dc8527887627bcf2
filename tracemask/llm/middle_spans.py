"""Fill-in-the-middle examples: move a span of each text behind the rest.

A text is cut into prefix, middle and suffix at two places counted in code
points, and written with markers so that a model learns to fill the gap.

Texts are handled as UTF-8 bytes, where a code point has no fixed place. A
rolling hash over 32 bytes cuts them into chunks, so that passages shared by many
texts give equal chunks wherever they stand. For each chunk, found again by its
whole content, a summary is kept: its code points, whether it holds a marker, and
the two bytes at either end, which show a marker that spans two chunks. Sums
of the chunks' counts lead to the chunk that holds a cut, and only that chunk is
searched for the exact place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = np.array([int.from_bytes(m.encode(), "big") for m in (PREFIX, SUFFIX, MIDDLE)])
# A chunk ends where 10 bits of the rolling hash are 0, but holds 64 to 8,192 bytes within a text.
CHUNK_BITS, LEAST_CHUNK, MOST_CHUNK = 10, 64, 8192
# Bytes hashed at a time, and bytes of chunks remembered before the memory is emptied.
WINDOW, REMEMBERED = 1 << 20, 1 << 26
_SPREAD = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(29)).astype(np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ascending places where the content of ``data`` ends a chunk."""
    ends = []
    for start in range(0, len(data), WINDOW):
        known = min(start, 31)
        rolled = _SPREAD[data[start - known:start + WINDOW]]
        for step in (1, 2, 4, 8, 16):
            rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
        ends.append(np.flatnonzero(rolled[known:] >> np.uint32(32 - CHUNK_BITS) == 0) + start + 1)
    found = np.concatenate(ends) if ends else np.empty(0, np.int64)
    return found[np.diff(found, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]


def chunk_bounds(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Bounds of all chunks of the texts that ``texts`` cuts ``data`` into."""
    bounds = np.unique(np.concatenate((texts, chunk_ends(data))))
    parts = np.maximum(-(-np.diff(bounds) // MOST_CHUNK), 1)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    split = np.repeat(bounds[:-1], parts) + np.repeat(np.diff(bounds), parts) * part // np.repeat(parts, parts)
    return np.append(split, bounds[-1])


def _begins(data: np.ndarray) -> np.ndarray:
    """Whether each byte begins a code point."""
    return data & 0xC0 != 0x80


class ChunkSummaries:
    """Summaries of chunks by content: code points, markers, first and last two bytes."""

    def __init__(self) -> None:
        self.places: dict[bytes, int] = {}
        self.rows, self.size = np.empty((0, 4), np.int64), 0

    def look_up(self, chunks: list[bytes]) -> np.ndarray:
        """One row for each of ``chunks``, none of them empty."""
        if self.size > REMEMBERED:
            self.__init__()
        fresh = list(dict.fromkeys(chunk for chunk in chunks if chunk not in self.places))
        if fresh:
            self.places.update(zip(fresh, range(len(self.places), len(self.places) + len(fresh)), strict=True))
            self.rows = np.concatenate((self.rows, self._summarize(fresh)))
            self.size += sum(map(len, fresh))
        return self.rows[np.fromiter(map(self.places.__getitem__, chunks), np.int64, len(chunks))]

    @staticmethod
    def _summarize(chunks: list[bytes]) -> np.ndarray:
        data = np.frombuffer(b"".join(chunks), np.uint8)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        ends = np.cumsum(lengths)
        starts = ends - lengths
        points = np.add.reduceat(_begins(data), starts, dtype=np.int64)
        opened = np.flatnonzero(data[:-2] == ord("<"))
        opened = opened[np.isin(data[opened].astype(np.int64) << 16 | data[opened + 1].astype(np.int64) << 8 | data[opened + 2], _MARKERS)]
        chunk = np.searchsorted(ends, opened, "right")
        marked = np.bincount(chunk[opened + 3 <= ends[chunk]], minlength=len(chunks))
        wide = data.astype(np.int64)
        second, last = np.minimum(starts + 1, len(data) - 1), ends - 1
        head = wide[starts] << 8 | np.where(lengths > 1, wide[second], 0)
        tail = np.where(lengths > 1, wide[last - 1], 0) << 8 | wide[last]
        return np.stack((points, marked, head, tail), 1)


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its values; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _draws(key: object, seed: int) -> tuple[int, int, int, int]:
    name = f"{seed}:{'' if key is None else key}"
    drawn = hashlib.sha256(name.encode()).digest()
    return tuple(int.from_bytes(drawn[i:i + 4], "big") for i in (0, 4, 8, 12))


def _rearranged(seed: int, plain: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ChunkSummaries()
        for batch in batches:
            data, texts = _text_bytes(batch["text"])
            whole = data.tobytes()
            bounds = chunk_bounds(data, texts) if len(data) else np.zeros(1, np.int64)
            found = known.look_up([whole[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]) if len(data) else np.empty((0, 4), np.int64)
            points = np.concatenate(([0], np.cumsum(found[:, 0])))
            # A marker over the bound before a chunk counts for that chunk, unless a text starts there.
            joint = found[:-1, 3] << 16 | found[1:, 2]
            over = np.isin(joint >> 8, _MARKERS) | np.isin(joint & 0xFFFFFF, _MARKERS)
            marks = found[:, 1].copy()
            marks[1:] += over & ~np.isin(bounds[1:-1], texts)
            marks = np.concatenate(([0], np.cumsum(marks)))
            first = np.searchsorted(bounds, texts)

            def place(point: int, end: int) -> int:
                """Byte at which the code point number ``point`` of the batch begins."""
                chunk = int(np.searchsorted(points, point, "right")) - 1
                if chunk == len(found) or bounds[chunk] >= end:
                    return end
                begins = np.flatnonzero(_begins(data[bounds[chunk]:bounds[chunk + 1]]))
                return int(bounds[chunk] + begins[point - points[chunk]])

            rows = []
            for key, at, to, start, end in zip(batch["key"].to_pylist(), first[:-1], first[1:], texts[:-1].tolist(), texts[1:].tolist(), strict=True):
                n = int(points[to] - points[at])
                one, two, three, four = _draws(key, seed)
                if not n or marks[to] > marks[at] or three % 100 >= 100 - plain:
                    rows.append((n, "plain", None, None, whole[start:end]))
                    continue
                low, high = sorted((one % (n + 1), two % (n + 1)))
                left, right = (place(int(points[at]) + cut, end) if cut < n else end for cut in (low, high))
                prefix, middle, suffix = whole[start:left], whole[left:right], whole[right:end]
                if four % 100 < suffix_first:
                    form, parts = "spm", (SUFFIX.encode(), suffix, PREFIX.encode(), prefix)
                else:
                    form, parts = "psm", (PREFIX.encode(), prefix, SUFFIX.encode(), suffix)
                rows.append((n, form, low, high - low, b"".join((*parts, MIDDLE.encode(), middle))))
            n, form, low, middle, output = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(low, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                names=["key", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def move_middles(docs: DataFrame, text: str = "text", key: str = "doc_id", *, seed: int = 1,
                 plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Training examples with the middle last: ``key, n, form, prefix_chars,
    middle_chars, output``.

    ``n`` counts code points. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (for ``suffix_first`` percent of the others) or ``plain``, the unchanged
    text, for ``plain`` percent, for empty texts and for texts that hold a marker.
    All choices follow from ``seed`` and the key alone.

    Null text counts as empty, and rows with a null key are drawn alike. Repeated
    rows stay repeated, an empty table gives an empty table, and other columns are
    left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(_rearranged(seed, plain, suffix_first),
                            f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return found.withColumnRenamed("key", key)


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text from which ``output`` was made. Parts hold no marker, so the first
    marker of each kind ends the part before it."""
    out, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    second = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    head = F.call_function("substring_index", F.substring(out, 4, 1 << 30), second, F.lit(1))
    rest = F.substring(out, F.length(head) + 7, F.lit(1 << 30))
    tail = F.substring_index(rest, MIDDLE, 1)
    middle = F.substring(rest, F.length(tail) + 4, F.lit(1 << 30))
    return (F.when(form == "psm", F.concat(head, middle, tail))
            .when(form == "spm", F.concat(tail, middle, head)).otherwise(out))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, with a digest of each and of
    the text restored from it."""
    found = move_middles(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"))
