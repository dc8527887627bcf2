"""Token ids in blocks packed by an adaptive context-mixing range coder.

An id is coded as four hexadecimal digits. Each digit's chances mix three
predictions: how often it followed the digits before it in this block (order 0),
the id that last followed the previous id (order 1), and the id that last followed
the previous two (order 2). The last two gain weight as they prove right. Every
block starts with a fresh model and carries a checksum, so any block can be read
alone. Many blocks are coded side by side: each step codes one digit of every block.

A block is, in little-endian order: the magic ``IDB1``, the number of ids (uint32),
the crc32 of the ids as uint32 values, and the 16-bit words of the range coder.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

MAGIC = b"IDB1"
BLOCK_IDS = 4096
# Blocks coded side by side; a model takes about 0.2 MB a block.
LANES = 1024

_HEAD = struct.Struct("<4sII")
_SLOTS = 1 << 14
_TOP, _LOW = np.uint64(1 << 48), np.uint64(1 << 32)
_WORD = np.uint64(16)


class _Model:
    """Predictions for the next digit of every lane."""

    def __init__(self, lanes: int):
        self.rows = np.arange(lanes)
        self.counts = np.ones((lanes, 1 + 16 + 256 + 4096, 16), np.uint16)
        self.after_one = np.zeros((lanes, _SLOTS), np.uint16)
        self.after_two = np.zeros((lanes, _SLOTS), np.uint16)
        self.last, self.pair = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.right = np.ones((2, lanes), np.int64)
        self.wrong = np.ones((2, lanes), np.int64)

    def start_id(self) -> None:
        self.guesses = (self.after_one[self.rows, self.last % _SLOTS].astype(np.int64), self.after_two[self.rows, self.pair].astype(np.int64))
        self.trust = self.right * 16 // self.wrong
        self.prefix, self.context = np.zeros(len(self.rows), np.int64), 0
        self.level = 0

    def sums(self) -> np.ndarray:
        """Cumulative weights of the 16 digits, ``(lane, digit)``; at most 2**22 in all."""
        self.place = self.prefix + self.context
        weights = self.counts[self.rows, self.place].astype(np.int64)
        total = weights.sum(axis=1)
        for guess, trust in zip(self.guesses, self.trust, strict=True):
            agrees = guess >> (16 - 4 * self.level) == self.prefix
            weights[self.rows, guess >> (12 - 4 * self.level) & 15] += agrees * np.minimum(total * trust >> 4, 1 << 20)
        return np.cumsum(weights, axis=1)

    def take_digit(self, digit: np.ndarray) -> None:
        cell = self.counts[self.rows, self.place, digit] + np.uint16(24)
        self.counts[self.rows, self.place, digit] = cell
        full = np.flatnonzero(cell > 8000)
        if len(full):
            self.counts[full, self.place[full]] = (self.counts[full, self.place[full]] >> 1) + 1
        self.context = self.context * 16 + 1
        self.prefix = self.prefix * 16 + digit
        self.level += 1

    def end_id(self) -> None:
        for at, guess in enumerate(self.guesses):
            hit = guess == self.prefix
            self.right[at] += hit
            self.wrong[at] += ~hit
        self.after_one[self.rows, self.last % _SLOTS] = self.prefix
        self.after_two[self.rows, self.pair] = self.prefix
        self.pair = (self.last * 40503 + self.prefix * 2654435761 >> 7) % _SLOTS
        self.last = self.prefix


def _narrow(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes that must move on by one word, and the spans they have then."""
    settled = (low ^ (low + span)) < _TOP
    small = ~settled & (span < _LOW)
    return settled | small, np.where(small, (~low + np.uint64(1)) & (_LOW - np.uint64(1)), span)


def pack(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Each array of ids below 65,536 as one block."""
    packed: list[bytes] = []
    for at in range(0, len(blocks), LANES):
        packed.extend(_pack(blocks[at:at + LANES]))
    return packed


def _pack(blocks: Sequence[np.ndarray]) -> list[bytes]:
    sizes = np.array([len(x) for x in blocks], np.int64)
    ids = np.zeros((int(sizes.max(initial=0)), len(blocks)), np.int64)
    for lane, block in enumerate(blocks):
        ids[:len(block), lane] = block
    model = _Model(len(blocks))
    low, span = np.zeros(len(blocks), np.uint64), np.full(len(blocks), (1 << 64) - 1, np.uint64)
    words, filled = np.zeros((len(blocks), int(sizes.max(initial=0)) + 64), np.uint16), np.zeros(len(blocks), np.int64)
    for step, row in enumerate(ids):
        busy = step < sizes
        model.start_id()
        for shift in (12, 8, 4, 0):
            digit = row >> shift & 15
            sums = model.sums()
            upper = sums[model.rows, digit]
            lower = np.where(digit > 0, sums[model.rows, digit - 1], 0)
            part = span // sums[:, 15].astype(np.uint64)
            low = low + part * lower.astype(np.uint64)
            span = part * (upper - lower).astype(np.uint64)
            while True:
                move, wide = _narrow(low, span)
                lanes = np.flatnonzero(move)
                if not len(lanes):
                    break
                kept = lanes[busy[lanes]]
                if len(kept) and filled[kept].max() >= words.shape[1]:
                    words = np.pad(words, ((0, 0), (0, words.shape[1])))
                words[kept, filled[kept]] = low[kept] >> np.uint64(48)
                filled[kept] += 1
                low[lanes] <<= _WORD
                span[lanes] = wide[lanes] << _WORD
            model.take_digit(digit)
        model.end_id()
        for lane in np.flatnonzero(sizes == step + 1):  # four more words settle the last digits
            if filled[lane] + 4 > words.shape[1]:
                words = np.pad(words, ((0, 0), (0, words.shape[1])))
            words[lane, filled[lane]:filled[lane] + 4] = [int(low[lane]) >> shift & 0xFFFF for shift in (48, 32, 16, 0)]
            filled[lane] += 4
    return [_HEAD.pack(MAGIC, len(block), zlib.crc32(np.asarray(block, "<u4").tobytes())) + words[lane, :filled[lane]].astype("<u2").tobytes()
            for lane, block in enumerate(blocks)]


def unpack(packed: Sequence[bytes]) -> list[np.ndarray]:
    """The ids of each block; raises ValueError if a block is damaged."""
    found: list[np.ndarray] = []
    for at in range(0, len(packed), LANES):
        found.extend(_unpack(packed[at:at + LANES]))
    return found


def _unpack(packed: Sequence[bytes]) -> list[np.ndarray]:
    heads = [_HEAD.unpack_from(x) if len(x) >= _HEAD.size else (b"", 0, 0) for x in packed]
    if any(magic != MAGIC for magic, _, _ in heads):
        raise ValueError("not a block of ids")
    sizes = np.array([x[1] for x in heads], np.int64)
    longest = max((len(x) for x in packed), default=0) // 2 + 8
    words = np.zeros((len(packed), longest), np.uint64)
    for lane, data in enumerate(packed):
        body = np.frombuffer(data[_HEAD.size:len(data) - (len(data) & 1)], "<u2")
        words[lane, :len(body)] = body
    model, rows = _Model(len(packed)), np.arange(len(packed))
    low, span = np.zeros(len(packed), np.uint64), np.full(len(packed), (1 << 64) - 1, np.uint64)
    code = words[:, 0] << np.uint64(48) | words[:, 1] << np.uint64(32) | words[:, 2] << _WORD | words[:, 3]
    read = np.full(len(packed), 4)
    ids = np.zeros((int(sizes.max(initial=0)), len(packed)), np.uint16)
    for step in range(len(ids)):
        model.start_id()
        for _ in range(4):
            sums = model.sums()
            part = span // sums[:, 15].astype(np.uint64)
            target = np.minimum((code - low) // part, (sums[:, 15] - 1).astype(np.uint64)).astype(np.int64)
            digit = (sums <= target[:, None]).sum(axis=1)
            upper = sums[rows, digit]
            lower = np.where(digit > 0, sums[rows, digit - 1], 0)
            low = low + part * lower.astype(np.uint64)
            span = part * (upper - lower).astype(np.uint64)
            while True:
                move, wide = _narrow(low, span)
                lanes = np.flatnonzero(move)
                if not len(lanes):
                    break
                code[lanes] = code[lanes] << _WORD | words[lanes, np.minimum(read[lanes], longest - 1)]
                read[lanes] += 1
                low[lanes] <<= _WORD
                span[lanes] = wide[lanes] << _WORD
            model.take_digit(digit)
        model.end_id()
        ids[step] = model.last
    found = [ids[:size, lane].astype(np.uint32) for lane, size in enumerate(sizes)]
    if any(zlib.crc32(x.astype("<u4").tobytes()) != head[2] for x, head in zip(found, heads, strict=True)):
        raise ValueError("a block of ids is damaged")
    return found
