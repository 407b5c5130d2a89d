"""Token ids of many texts from the ids of their distinct pieces.

Tokenisers never merge across certain borders (split-pattern matches, white space), and the
pieces between them recur, so each distinct piece is encoded once per worker and texts are
put together from the stored ids by array operations. Workers outlive their tasks, so a store
that is no longer used gives its memory back.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from itertools import compress, islice

import numpy as np

MOST_PIECES = 1_000_000  # kept per worker; beyond that only those that recur stay
IDLE_SECONDS = 5.0  # after which an unused store is emptied


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs flat[start : start + length], one after the other."""
    shift = starts - np.cumsum(lengths) + lengths
    return flat[np.repeat(shift, lengths) + np.arange(lengths.sum())]


class Places(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece) -> int:
        self[piece] = place = len(self)
        return place


class PieceStore:
    """Remembers the ids of every piece (text or bytes) that `encode` was asked for."""

    def __init__(self, encode: Callable[[list], list[np.ndarray]], most: int = MOST_PIECES, idle_seconds: float = IDLE_SECONDS):
        self.encode, self.most, self.idle_seconds = encode, most, idle_seconds
        self.in_use, self.timer = threading.RLock(), None
        self.clear()

    def clear(self) -> None:
        with self.in_use:
            self.places = Places()
            self.flat, self.starts, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)
            self.uses = np.empty(0, np.int64)

    def keep_recurring(self) -> None:
        """Drop the pieces looked up only once since the last time; most words of a corpus are such. Too many others go as well."""
        again = self.uses > 1
        if 2 * again.sum() > self.most:
            return self.clear()
        self.places = Places(zip(compress(self.places, again), range(again.sum()), strict=True))
        self.flat, self.lengths = gathered(self.flat, self.starts[again], self.lengths[again]), self.lengths[again]
        self.starts, self.uses = np.cumsum(self.lengths) - self.lengths, np.zeros(len(self.lengths), np.int64)

    def ids(self, texts: Iterable[list]) -> list[np.ndarray]:
        """The ids of each text, given as its pieces."""
        with self.in_use:
            if self.timer:
                self.timer.cancel()
            found = self._ids(texts)
            self.timer = threading.Timer(self.idle_seconds, self.clear)
            self.timer.daemon = True
            self.timer.start()
            return found

    def _ids(self, texts: Iterable[list]) -> list[np.ndarray]:
        if len(self.places) > self.most:
            self.keep_recurring()
        known = len(self.places)
        places = [np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces)) for pieces in texts]
        if new := list(islice(self.places, known, None)):
            found = self.encode(new)
            lengths = np.array([len(f) for f in found], np.int64)
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, *found]).astype(np.uint32)
        uses = np.bincount(np.concatenate([np.empty(0, np.int64), *places]), minlength=len(self.places))
        uses[:known] += self.uses
        self.uses = uses
        return [gathered(self.flat, self.starts[at], self.lengths[at]) for at in places]


def batches(texts: Iterable, most_chars: int = 4 << 20) -> Iterable[list]:
    """Lists of consecutive texts of about `most_chars` in all."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= most_chars:
            yield held
            held, size = [], 0
    if held:
        yield held
