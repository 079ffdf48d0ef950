"""Word positions and hashes of whole text columns, computed with numpy on Arrow buffers.

Texts stay UTF-8 bytes from Spark to numpy: no Python string is made per word. A word is a
run of bytes of one class, so every byte class here is a set of ASCII characters plus,
where stated, all bytes of non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_R = np.uint64(0x9E3779B97F4A7C15 | 1)
_R_INVERSE = np.uint64(pow(int(_R), -1, 1 << 64))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and how each byte counts in a word's hash."""

    inside: np.ndarray
    value: np.ndarray


def _rule(separators: bytes, lower: bool) -> WordRule:
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    value = np.arange(1, 257, dtype=np.uint64)
    if lower:
        value[65:91] = value[97:123]
    return WordRule(inside, value)


# Digits, Latin letters without regard to case, and every non-ASCII character.
LETTER_WORDS = _rule(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), True
)
# Everything between ASCII white space, unchanged.
SPACE_WORDS = _rule(bytes([0x20, *range(0x09, 0x0E)]), False)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over their range."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of a run of texts: byte starts and ends, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # n + 1 bounds: text i has the words first[i] to first[i + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def room(self, k: int) -> np.ndarray:
        """For each word, whether k words of its own text begin there."""
        end = np.repeat(self.first[1:], self.counts())
        return np.arange(len(self.hashes)) + k <= end


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for at, base in enumerate((_R, _R_INVERSE)):
            steps = np.full(n, base)
            steps[0] = 1
            _powers[at] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values of each span; equal runs of values hash alike wherever they lie."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def _cuts(raw: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Iterator[tuple[int, int]]:
    """Pieces of about PIECE_BYTES that never cut a word."""
    low, size = 0, len(raw)
    while low < size:
        high = low + PIECE_BYTES
        while high < size:
            gaps = np.flatnonzero(~rule.inside[raw[high - 4096 : high]])
            border = offsets[np.searchsorted(offsets, high, side="right") - 1]
            cut = max(high - 4096 + gaps[-1] + 1 if len(gaps) else low, border)
            if cut > low:
                high = int(cut)
                break
            high += PIECE_BYTES
        high = min(high, size)
        yield low, high
        low = high


def find_words(raw: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Every word of the texts in ``raw``; work memory is bounded by the piece size."""
    starts, ends, hashes = [], [], []
    for low, high in _cuts(raw, offsets, rule):
        piece = raw[low:high]
        inside = rule.inside[piece]
        breaks = np.zeros(len(piece) + 1, bool)
        breaks[0] = breaks[-1] = True
        own = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high, "right")]
        breaks[own - low] = True
        begin = inside.copy()
        begin[1:] &= ~inside[:-1] | breaks[1:-1]
        finish = inside.copy()
        finish[:-1] &= ~inside[1:] | breaks[1:-1]
        s, e = np.flatnonzero(begin), np.flatnonzero(finish)
        if not len(s):
            continue
        starts.append(s + low)
        ends.append(e + 1 + low)
        hashes.append(span_hashes(rule.value[piece], s, e + 1))
    joined = [np.concatenate(x) if x else np.zeros(0, t) for x, t in
              ((starts, np.int64), (ends, np.int64), (hashes, np.uint64))]
    return Words(*joined, np.searchsorted(joined[0], offsets))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k values from each position on; the last k - 1 entries are meaningless."""
    def join(left: np.ndarray, width: int, right: np.ndarray) -> np.ndarray:
        out = left.copy()
        if len(left) > width:
            out[:-width] += right[width:] * np.uint64(pow(int(_R), width, 1 << 64))
        return out

    out, covered, run, width = None, 0, hashes, 1
    while True:
        if k & width:
            out = run if out is None else join(run, width, out)
            covered += width
        if covered == k:
            return mix(out + np.uint64(k))
        run = join(run, width, run)
        width *= 2


def grams_at(hashes: np.ndarray, positions: np.ndarray, k: int) -> np.ndarray:
    """The entries of ``gram_hashes(hashes, k)`` at the given positions only."""
    out = np.zeros(len(positions), np.uint64)
    for j in range(k):
        out += hashes[positions + j] * np.uint64(pow(int(_R), j, 1 << 64))
    return mix(out + np.uint64(k))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of the ``width`` values from each position on, fewer at the end."""
    out, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        if len(out) > step:
            out[:-step] = np.minimum(out[:-step], out[step:])
        have += step
    return out


def slices(batch: pa.RecordBatch, text: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in row slices of about ``limit`` text bytes, one row at least."""
    column = batch.column(text)
    if not batch.num_rows:
        return
    _, bounds = text_bytes(column)
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(bounds, bounds[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), batch.num_rows)
        yield batch.slice(low, high - low)
        low = high
