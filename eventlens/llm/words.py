"""Words of whole batches of text as 64-bit hashes, computed with numpy.

A batch's UTF-8 bytes are read straight from its Arrow buffer. A word's hash
is a polynomial over its bytes, so one pass of array operations hashes all
words at once. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

STEP = 1 << 20
PIECE = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64)
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

SPACES = _SPACE
"""Words end at ASCII white space."""
MARKS = _PUNCTUATION
"""Words end at every ASCII character but letters and digits."""


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2^64."""
    with np.errstate(over="ignore"):
        return tuple(np.multiply.accumulate(np.full(size, base, dtype=np.uint64))
                     for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and where each text begins and ends in them."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def pieces(batches: Iterator[pa.RecordBatch], size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in batches of about ``size`` bytes of text, or one row if it is longer.

    A worker keeps the memory of its largest batch, so batches should not grow with the texts.
    """
    for batch in batches:
        _, offsets = _buffer(batch.column("text"))
        places = offsets - offsets[0]
        cuts = np.searchsorted(places, np.arange(size, places[-1], size))
        bounds = np.unique([0, *cuts, len(batch)]).tolist()
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(start, end - start)


def _stop(data: np.ndarray, offsets: np.ndarray, at: int, gaps: np.ndarray) -> int:
    """The first place from ``at`` on where no word is cut."""
    limit = int(offsets[np.searchsorted(offsets, at)])
    while at < limit:
        free = gaps[data[at:min(at + 4096, limit)]]
        if free.any():
            return at + int(free.argmax())
        at += len(free)
    return limit


def hashed_words(texts: pa.Array, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """All words of ``texts`` as hashes, and the bounds of each text's words among them.

    A null text has no words.
    """
    data, offsets = _buffer(texts)
    values = np.where(gaps[_LOWER], 0, _BYTE).astype(np.uint64)[_LOWER]
    hashes, places = [], []
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = _stop(data, offsets, min(at + STEP, end), gaps)
        part = data[at:stop]
        power, inverse = _powers(max(STEP, 1 << (len(part) - 1).bit_length()))
        gap = gaps[part]
        first = ~gap
        first[1:] &= gap[:-1]
        edges = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        first[edges] = ~gap[edges]
        starts = np.flatnonzero(first)
        if len(starts):
            sums = np.add.reduceat(values[part] * power[:len(part)], starts)
            hashes.append(mixed(sums * inverse[starts]))
            places.append(starts + at)
        at = stop
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def joined(*parts: np.ndarray) -> np.ndarray:
    """One hash for each row of hashes; their order matters."""
    out = parts[0]
    for part in parts[1:]:
        out = mixed(out * np.uint64(0xD6E8FEB86659FD93) + part)
    return out


def word_runs(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of ``n`` words in a row, their bounds by text, and each one's first word.

    A text of fewer words has none.
    """
    counts = np.diff(bounds)
    runs = np.maximum(counts - n + 1, 0)
    where = np.zeros(len(bounds), np.int64)
    np.cumsum(runs, out=where[1:])
    first = np.repeat(bounds[:-1] - where[:-1], runs) + np.arange(where[-1])
    if not len(first):
        return np.empty(0, np.uint64), where, first
    size = len(words) - n + 1
    return joined(*[words[i:i + size] for i in range(n)])[first], where, first


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Word runs of each text; a text of 1 to ``n - 1`` words has one shingle of them all."""
    runs, where, _ = word_runs(words, bounds, n)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if not len(short):
        return runs, where
    own = [joined(np.full(1, counts[i], np.uint64), *words[bounds[i]:bounds[i + 1], None])[0] for i in short]
    sizes = np.diff(where)
    sizes[short] = 1
    return np.insert(runs, where[short], own), np.concatenate([[0], np.cumsum(sizes)])
