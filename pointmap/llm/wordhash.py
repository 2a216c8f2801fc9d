"""Hashes of all words of a batch of texts at once, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, BASE_INVERSE):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def text_blocks(texts: pa.Array, block_bytes: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text offsets of successive runs of whole texts (null: empty), about ``block_bytes`` each."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, "right")) - 1)
        yield data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, stem: int = 0) -> tuple[np.ndarray, ...]:
    """Hash of every word in order, and the number of the text that holds it.

    ``letters`` maps a byte to the byte to hash, or to 0 between words. Words end where their text ends. With
    ``stem``, the hashes of the words cut after so many bytes follow as a third array.
    """
    chars = letters[data]
    word = chars > 0
    joined = np.zeros(len(data) + 1, bool)  # joined[i]: bytes i - 1 and i belong to one word
    joined[1:-1] = word[1:] & word[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(word & ~joined[:-1])
    ends = np.flatnonzero(word & ~joined[1:]) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(chars * power[:len(data)], out=sums[1:])
    text = np.searchsorted(offsets, starts, "right") - 1
    whole = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    if not stem:
        return whole, text
    return whole, text, _mixed((sums[np.minimum(ends, starts + stem)] - sums[starts]) * inverse[starts])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))
