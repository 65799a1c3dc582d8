"""Smallest hashes in sliding windows."""

from __future__ import annotations

import numpy as np

_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def window_minima(hashes: np.ndarray, width: int, starts: np.ndarray, row: np.ndarray):
    """The places with the smallest hash in some window of `width` places, the first of equal ones.

    starts: where the windows begin, ascending; row: the text of each window.
    Returns the places, their texts, and the first and last window of each.
    """
    least, reach = (hashes & _HIGH) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    place = (least[starts] & _LOW).astype(np.int64)
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    return place[new], row[new], starts[new], starts[np.append(new[1:], True)[: len(new)]]
