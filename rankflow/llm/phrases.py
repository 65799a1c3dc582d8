"""Texts reduced to the words that a given set of phrases is made of."""

from __future__ import annotations

import numpy as np


class Vocabulary:
    """Numbers the distinct words of a phrase set from 1; every other word is 0."""

    def __init__(self, phrases: list[np.ndarray]):
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *phrases]))
        self._seen = np.zeros(1 << 20, bool)
        self._seen[self.known >> np.uint64(44)] = True

    def __len__(self) -> int:
        return len(self.known)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of hashed words. Most unknown words are told by a few bits of their hash."""
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self._seen[hashes >> np.uint64(44)])
        if len(maybe):
            wanted = hashes[maybe]
            at = np.minimum(np.searchsorted(self.known, wanted), len(self.known) - 1)
            out[maybe] = np.where(self.known[at] == wanted, at + 1, 0)
        return out


def known_runs(numbers: np.ndarray, row: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The words in runs of at least `least` known words of one text, and the number of each word's run.

    A phrase of `least` words or more can only occur inside such a run.
    """
    at = np.flatnonzero(numbers)
    if not len(at):
        return at, at
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(row[at]) != 0)
    run = np.cumsum(new) - 1
    long = np.bincount(run) >= least
    keep = long[run]
    return at[keep], (np.cumsum(long) - 1)[run[keep]]
