"""Vectorised views of Arrow text columns: bytes, words and hashes of words and windows.

Everything here works on one Arrow batch at a time and in slices of about a
megabyte, so the working memory does not follow the length of a text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20

_rng = np.random.default_rng(20)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset where each row starts (and the end); a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if texts.offset:
        texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def row_slices(texts: pa.Array, most: int = SLICE << 3) -> Iterator[slice]:
    """Neighbouring rows whose texts have ``most`` bytes together, or one row with more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + most, "right")))
        yield slice(low, high)
        low = high
        give_back_memory()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a finaliser that maps distinct values to distinct values)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as they were needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:n], cls.down[:n]


def running_sums(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of the bytes, and the factors that move a range to the origin.

    The bytes from ``s`` to ``e`` have the hash ``(sums[e] - sums[s]) * factors[s]``.
    """
    up, down = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], dtype=np.uint64, out=sums[1:])
    return sums, down


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each run of bytes other than ASCII white space; rows never join."""
    space = SPACE[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first = ~space
    last = first.copy()
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    first[inner] = ~space[inner]
    last[inner - 1] = ~space[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; the ranges are in order and do not overlap.

    ``fold`` reads A-Z as a-z.
    """
    codes = _FOLDED_CODES if fold else _BYTE_CODES
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + SLICE, "right")))
        sums, down = running_sums(data[low:ends[j - 1]], codes)
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mixed(out)


def word_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring word hashes, by the first word's place."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mixed(out)



def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers from 0 to 2**32 - 1 in few bytes: equal places of all numbers side by side, compressed."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers that ``pack_numbers`` was given."""
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def give_back_memory() -> None:
    """Return freed memory to the system; Python workers are reused and otherwise keep what earlier tasks needed."""
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except AttributeError:
        pass  # only some C libraries can
