"""Words of whole Arrow text batches as hashes, computed with numpy.

A batch is taken as one byte string with document offsets, so that splitting,
lower-casing and hashing cost a few array operations for thousands of
documents instead of Python work for every word. All separators used here are
ASCII bytes, which never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text handled at once; one longer document is still taken whole.
SLICE_BYTES = 1 << 20

#: ASCII white space: space and the control characters tab to carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15


def _table(condition) -> np.ndarray:
    return np.array([condition(b) for b in range(256)])


#: Words are runs of anything but ASCII white space.
SPACED = _table(lambda b: b not in WHITE_SPACE)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _table(lambda b: b >= 0x80 or chr(b).isalnum())
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base and of its inverse modulo 2^64."""
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return of(_BASE), of(pow(_BASE, -1, 2**64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers; sizes are rounded up so that tables are reused."""
    return _powers(1 << max(20, (size - 1).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows ``(first, last, bytes, offsets)`` of
    about ``size`` bytes. Null texts have no bytes. Every row is in one run."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span, equal for equal content."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each
    document (one more entry than documents)."""
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])[:len(data)] & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]])[:len(data)] & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes; runs may cross documents."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    up, down = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:len(words) - size + 1])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start .. start + length - 1`` of all ranges, in a row."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
