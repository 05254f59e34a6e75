"""Words of many texts as arrays of 64-bit hashes, without a Python object for each word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that part words: ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
#: A fixed random number for each byte, and powers of an odd one for its place in the word.
_BYTE = np.random.default_rng(42).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """``hashes`` of the words of all texts in order, where they lie in ``data``, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray   # one more entry than texts
    data: np.ndarray    # the texts' bytes, A-Z in lower case


def mixed_bits(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a finaliser in the manner of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts after each other and where each begins; NULL texts have none."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole is not None and whole.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` modulo 2**64: those of 0 to 4095, and ``n`` multiples of 4096 from 0 on."""
    low = np.cumprod(np.append(np.uint64(1), np.full(4095, base, np.uint64)))
    return low, np.cumprod(np.append(np.uint64(1), np.full(n - 1, pow(base, 4096, 1 << 64), np.uint64)))


def hashed(texts: pa.Array, breaks: np.ndarray = SPACE) -> Words:
    """Fold A-Z, cut texts at the bytes that ``breaks`` marks, and hash each word.

    Equal words have equal hashes in every text, task and run.  Two words
    share a hash by chance only: once in about 10**7 vocabularies of a
    million words.
    """
    raw, offsets = utf8(texts)
    data = _FOLD[raw]
    inside = ~breaks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, starts, first, data)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    # Each byte is weighed by its place in all the data; the place of the word's start is then taken out again.
    blocks = -(-len(data) // 4096)
    letters = np.zeros((blocks, 4096), np.uint64)
    np.take(np.where(breaks, np.uint64(0), _BYTE), data, out=letters.reshape(-1)[:len(data)], mode="clip")
    low, high = _powers(_BASE, blocks)
    letters *= low
    letters *= high[:, None]
    low, high = _powers(_INVERSE, blocks)
    values = np.add.reduceat(letters.reshape(-1), starts) * low[starts & 4095] * high[starts >> 12] * np.uint64(_BASE)
    return Words(mixed_bits(values), starts, np.flatnonzero(closes) + 1, first, data)
