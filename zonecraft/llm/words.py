"""Hashes of words and of word sequences for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .chunks import ASCII_SPACE, text_bytes

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SLICE_BYTES = 1 << 20

# Every ASCII byte that is neither a letter nor a digit separates folded words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """Hashes of any ranges of a sequence, from one running sum of its values times powers of a base."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(values) >= len(RangeHash.powers):
            size = max(len(values) + 1, SLICE_BYTES + 1)
            for name, base in (("powers", BASE), ("inverses", BASE_INVERSE)):
                table = np.full(size, base)
                table[0] = 1
                setattr(RangeHash, name, np.multiply.accumulate(table))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * RangeHash.powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        content = (self.sums[ends] - self.sums[starts]) * RangeHash.inverses[starts]
        return mix(content + (ends - starts).astype(np.uint64))


def _byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, piece: int = SLICE_BYTES) -> np.ndarray:
    """What ``RangeHash`` gives for ascending, non-empty ranges of bytes, from sums over one piece of the bytes at a time.

    A very long text so takes memory by its words, not by a multiple of its bytes.
    """
    content, before = np.empty(len(starts), np.uint64), np.empty(len(starts), np.uint64)
    inverse = np.empty(len(starts), np.uint64)
    total, power, back = 0, 1, 1
    for at in range(0, len(data), piece):
        part = RangeHash(data[at : at + piece].astype(np.uint64) + np.uint64(1))
        first, last = np.searchsorted(starts, (at, at + piece))
        inner = starts[first:last] - at
        before[first:last] = part.sums[inner] * np.uint64(power) + np.uint64(total)
        inverse[first:last] = RangeHash.inverses[inner] * np.uint64(back)
        first, last = np.searchsorted(ends, (at, at + piece), side="right")
        content[first:last] = part.sums[ends[first:last] - at] * np.uint64(power) + np.uint64(total)
        total = (total + int(part.sums[-1]) * power) % 2**64
        power = power * pow(int(BASE), piece, 2**64) % 2**64
        back = back * pow(int(BASE_INVERSE), piece, 2**64) % 2**64
    content -= before
    content *= inverse
    return mix(content + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in a row, and where each text's words start (with the end of the last).

    Words lie between ASCII white space and are taken as they are. With
    ``fold`` they are runs of letters and digits in lower case.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts) if fold else texts)
    outside = (NOT_ALPHANUMERIC if fold else ASCII_SPACE)[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = outside[1:] | outside[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    word = ~outside[starts]
    starts, ends = starts[word], ends[word]
    return _byte_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` folded words, and where each text's runs start.

    A text of fewer words has one run, of all its words; a text without any has none.
    """
    words, bounds = word_hashes(texts, fold=True)
    counts = np.diff(bounds)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], runs)
    ends = np.minimum(starts + size, np.repeat(bounds[1:], runs))
    return RangeHash(words)(starts, ends), first
