"""Vectorised hashes of bytes, words and windows of either.

A window's hash is a polynomial over its symbols' random 64-bit values, taken from prefix
sums, so every window of a text costs the same few array operations whatever its length.
Hashes depend only on content: equal windows have equal hashes in every document and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
SEGMENT = 1 << 18  # symbols hashed at once, which bounds memory for very long texts

_random = np.random.Generator(np.random.PCG64(20240229))
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()  # A-Z count as a-z
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])  # every ASCII byte but letters and digits

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept, and grown in powers of two."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits; one to one, so equality is kept."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(BASE, len(values)), out=sums[1:])
    return sums


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of `length` symbols, by start; none if there are fewer symbols."""
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    if len(values) > SEGMENT + length:
        parts = range(0, n, SEGMENT)
        return np.concatenate([window_hashes(values[i : i + SEGMENT + length - 1], length) for i in parts])
    sums = _prefix_sums(values)
    return mix((sums[length:] - sums[:-length]) * _powers_of(pow(BASE, -1, 2**64), n))


def _pieces(data: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about SEGMENT bytes that end at a break or at the end of the text."""
    start = 0
    while start < len(data):
        end = start + SEGMENT
        while end < len(data) and not breaks[data[end]]:
            end += 1
        yield start, min(end, len(data))
        start = end


def words(text: bytes, fold_case: bool = False, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of a text's words, the runs of bytes that are no `breaks` (ASCII white space)."""
    data = np.frombuffer(text, np.uint8)
    table = FOLDED_VALUES if fold_case else BYTE_VALUES
    starts, ends, hashes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for low, high in _pieces(data, breaks):
        piece = data[low:high]
        edges = np.flatnonzero(np.diff(breaks[piece], prepend=True, append=True))
        first, last = edges[::2], edges[1::2]
        sums = _prefix_sums(table[piece])
        hashes.append(mix((sums[last] - sums[first]) * _powers_of(pow(BASE, -1, 2**64), len(piece))[first]))
        starts.append(first + low)
        ends.append(last + low)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window of `length` that begins at one of `starts`."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least value among each `width` consecutive ones, the leftmost of equals.

    Values are compared by their upper 33 bits, so that value and position fit one integer;
    minima from both ends of blocks of `width` then give every window's in two passes.
    """
    n = len(values)
    if n < width:
        return np.empty(0, np.int64)
    keyed = (values & np.uint64(0xFFFFFFFF80000000)) | np.arange(n, dtype=np.uint64)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    blocks[:n] = keyed
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(from_right[: n - width + 1], from_left[width - 1 : n])
    return (least & np.uint64(0x7FFFFFFF)).astype(np.int64)
