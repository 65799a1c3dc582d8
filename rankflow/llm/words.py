"""Vectorised word splitting and hashing over Arrow text columns.

Texts are handled as UTF-8 bytes in numpy. A word is a run of bytes of one
class, so a class that holds every byte above 0x7F keeps non-ASCII characters
whole. Upper-case A-Z count as lower case, unless asked otherwise. Words and word
runs are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; a longer document is handled alone.
SLICE_BYTES = 2 << 20

WHITE_SPACE = [0x20, *range(0x09, 0x0E)]


def _classed(separators) -> np.ndarray:
    known = np.ones(256, bool)
    known[list(separators)] = False
    return known


#: Everything but ASCII white space.
SPACED = _classed(WHITE_SPACE)
#: ASCII letters and digits, and everything that is not ASCII.
ALPHANUMERIC = _classed(b for b in range(128) if not chr(b).isalnum())


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_EXACT_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES = _EXACT_VALUES.copy()
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets of its rows; null is empty."""
    column = column.cast(pa.string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches, column: str = "text", limit: int = SLICE_BYTES, rows: int = 1 << 10) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = min(max(at + 1, int(np.searchsorted(ends, before + limit, "right"))), at + rows)
            yield batch.slice(at, to - at)
            at = to


class Words:
    """The words of a text column.

    start, end: byte spans in `data`; hash: one 64-bit value a word; rows: for
    each text the index of its first word, and the number of words at the end.
    With `exact`, words that differ in case have different hashes.
    """

    def __init__(self, column: pa.Array, known: np.ndarray, exact: bool = False):
        self.data, self.offsets = flat_bytes(column)
        inside = known[self.data]
        cut = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        edge = np.zeros(len(inside) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        if len(inside):
            edge[0], edge[-1] = inside[0], inside[-1]
        edge_start, edge_end = edge[:-1] & inside, edge[1:] & inside
        edge_start[cut] = inside[cut]
        edge_end[cut - 1] = inside[cut - 1]
        self.start = np.flatnonzero(edge_start)
        self.end = np.flatnonzero(edge_end) + 1
        self.rows = np.searchsorted(self.start, self.offsets)
        power, inverse = power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_EXACT_VALUES if exact else _BYTE_VALUES)[self.data] * power[: len(self.data)], out=sums[1:])
        self.hash = scramble((sums[self.end] - sums[self.start]) * inverse[self.start])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    @property
    def row(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words, and the offsets of the texts in them.

        A text of fewer words, but not none, has its whole word sequence as its
        only run.
        """
        counts = self.counts
        made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        offsets = np.concatenate([[0], np.cumsum(made)])
        first = np.repeat(self.rows[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
        last = np.repeat(self.rows[1:], made)
        padded = np.concatenate([self.hash, np.zeros(size, np.uint64)])
        value = np.zeros(len(first), np.uint64)
        for i in range(size):
            here = first + i
            value = value * np.uint64(_BASE) + np.where(here < last, padded[here], np.uint64(0))
        return scramble(value), offsets


def hash_words(texts: list[str], known: np.ndarray) -> list[np.ndarray]:
    """The word hashes of each text."""
    words = Words(pa.array(texts, pa.string()), known)
    return [words.hash[a:b] for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]


def whole_groups(batches, key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by `key` so that none splits the rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        same = pc.is_null(keys) if not last.is_valid else pc.equal(keys, last).fill_null(False)
        first = int(np.argmax(same.to_numpy(zero_copy_only=False)))
        if held and first == 0 and held[-1].column(key)[-1] == last:
            held.append(batch)
            continue
        if first == 0:
            yield from _joined(held)
            held = [batch]
            continue
        yield from _joined([*held, batch.slice(0, first)])
        held = [batch.slice(first)]
    yield from _joined(held)


def _joined(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if held:
        yield held[0] if len(held) == 1 else pa.concat_batches(held)
