"""Text quality by a generalised additive model with pairwise interactions.

The model sums lookup tables: one for the bins of each feature, and one for
the bins of some pairs of features. Boosting goes through the tables in
cycles; each turn fits a tree of one split (two for a pair) to what is still
wrong and adds its leaf values to the table. Scoring looks up bins and adds.

Features are shares and ratios of the text's own bytes and words. The model is
fitted on the driver to a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.words import SPACED, Words, slices

#: Labelled rows that the model is fitted to, at most.
FIT_ROWS = 20_000
FEATURES = [
    "words", "word_length", "upper", "digits", "marks", "lines", "marked_words",
    "upper_words", "lone_marks", "distinct", "distinct_pairs", "top_word", "worst_marks", "worst_distinct",
]
_ASCII = np.arange(256)
_UPPER = (_ASCII >= ord("A")) & (_ASCII <= ord("Z"))
_LOWER = (_ASCII >= ord("a")) & (_ASCII <= ord("z"))
_DIGIT = (_ASCII >= ord("0")) & (_ASCII <= ord("9"))
_MARK = (_ASCII > 32) & (_ASCII < 127) & ~_UPPER & ~_LOWER & ~_DIGIT
#: Words in a window of the "worst" features.
WINDOW = 64


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _largest(values: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """Per row, the largest of its values (0 without any); owner: their rows, in order."""
    out = np.zeros(rows, values.dtype)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(first):
        out[owner[first]] = np.maximum.reduceat(values, first)
    return out


def _distinct(keys: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the number of distinct keys and the count of the most frequent."""
    order = np.sort((row.astype(np.uint64) << np.uint64(40)) | (keys >> np.uint64(24)))
    new = np.ones(len(order), bool)
    new[1:] = order[1:] != order[:-1]
    first = np.flatnonzero(new)
    owner = (order[first] >> np.uint64(40)).astype(np.int64)
    return np.bincount(owner, minlength=rows), _largest(np.diff(np.append(first, len(order))), owner, rows)


def features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; a text without words has zeros."""
    words = Words(column, SPACED)
    rows, n, row = len(column), words.counts, words.row
    size, data = np.diff(words.offsets), words.data
    upto = [np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)]) for kind in (_UPPER, _DIGIT, _MARK, _ASCII == 10)]
    per_byte = [np.diff(x[words.offsets]) / np.maximum(size, 1) for x in upto]
    upper, marks = (upto[i][words.end] - upto[i][words.start] for i in (0, 2))
    length = words.end - words.start
    marked, shouted, lone = marks >= 2, (upper >= 2) & (upper + marks == length), marks == length
    distinct, most = _distinct(words.hash, row, rows)
    pairs, offsets = words.shingles(2)
    pair_count, _ = _distinct(pairs, np.repeat(np.arange(rows), np.diff(offsets)), rows)
    # Windows are numbered through; each belongs to one text.
    window_count = -(-n // WINDOW)
    base = np.concatenate([[0], np.cumsum(window_count)])
    window = np.repeat(base[:-1], n) + (np.arange(len(row)) - words.rows[:-1][row]) // WINDOW
    held = np.bincount(window, minlength=base[-1])
    odd = np.bincount(window, marked | shouted | lone, minlength=base[-1]) / np.maximum(held, 1)
    few = 1 - _distinct(words.hash, window, base[-1])[0] / np.maximum(held, 1)
    owner = np.repeat(np.arange(rows), window_count)
    full = (held >= WINDOW // 2) | (window_count[owner] == 1)
    worst = [_largest(values[full], owner[full], rows) for values in (odd, few)]
    at_least = np.maximum(n, 1)
    columns = [
        np.log1p(n), _sums(length, words.rows) / at_least, *per_byte,
        *(_sums(x, words.rows) / at_least for x in (marked, shouted, lone)),
        distinct / np.sqrt(at_least), pair_count / np.maximum(np.diff(offsets), 1), most / at_least, *worst,
    ]
    return np.stack(columns, axis=1)


@dataclass
class AdditiveModel:
    """Bin edges for each feature, and the lookup tables of features and pairs."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 8

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)]

    def _coarse(self, i: int, bins: np.ndarray) -> np.ndarray:
        return bins * self.coarse // (len(self.edges[i]) + 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for table, b in zip(self.single, bins, strict=True):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[self._coarse(i, bins[i]), self._coarse(j, bins[j])]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(g, h):
    return g * g / (h + 1.0)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The best place to split a histogram of gradients, and its gain."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    return float(gain.max()), int(gain.argmax()) + 1


def _stump(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    at = _split(g, h)[1]
    leaf = [g[a].sum() / (h[a].sum() + 1.0) for a in (slice(0, at), slice(at, None))]
    return np.where(np.arange(len(g)) < at, *leaf)


def _two_level(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree on two features: a split on the first, then one on the second in either half."""
    best = (0.0, np.zeros_like(g))
    for at in range(1, len(g)):
        table, total = np.zeros_like(g), -_gain(g.sum(), h.sum())
        for half in (slice(0, at), slice(at, None)):
            sums = g[half].sum(0), h[half].sum(0)
            total += _split(*sums)[0] + _gain(sums[0].sum(), sums[1].sum())
            table[half] = _stump(*sums)
        if total > best[0]:
            best = (total, table)
    return best


def fit(x: np.ndarray, y: np.ndarray, cycles: int = 150, pairs: int = 6, rate: float = 0.15, bins: int = 32) -> AdditiveModel:
    """Fit the model to features x and labels y (0 or 1).

    Without rows every score is 0.5; with one label only, scores lie close to it.
    """
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(c, cuts)) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not len(y):
        return model
    at = model.bins(x)
    total = np.full(len(y), model.base)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(cycles):
        for i, table in enumerate(model.single):
            g, h = (np.bincount(at[i], v, len(table)) for v in slopes())
            step = rate * _stump(g, h)
            table += step
            total += step[at[i]]
    size = model.coarse
    cells = {(i, j): model._coarse(i, at[i]) * size + model._coarse(j, at[j]) for i in range(len(at)) for j in range(i + 1, len(at))}

    def grid(cell):
        return (np.bincount(cell, v, size * size).reshape(size, size) for v in slopes())

    chosen = sorted(cells, key=lambda k: -_two_level(*grid(cells[k]))[0])[:pairs]
    model.pairs = {k: np.zeros((size, size)) for k in chosen}
    for _ in range(cycles // 3):
        for k, table in model.pairs.items():
            step = rate * _two_level(*grid(cells[k]))[1]
            table += step
            total += step.ravel()[cells[k]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit the model to labelled documents.

    docs: doc_id and text. labels: doc_id and quality (0 or 1; other values are
    left aside). Of more than `rows` labels, those with the smallest hashes of
    their ids are taken, so that only so many documents are measured for it.
    """
    known = labels.where("quality in (0, 1)").selectExpr("doc_id as _id", "cast(quality as double) quality")
    sample = known.orderBy(F.xxhash64("_id"), "_id", "quality").limit(rows)

    def measure(batches):
        for batch in slices(batches):
            x = features(batch.column("text"))
            values = pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), values], ["doc_id", "quality", "x"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    found = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("doc_id", "quality", "text")
    table = found.mapInArrow(measure, "doc_id long, quality double, x array<double>").toArrow()
    order = np.argsort(table.column("doc_id").to_numpy(), kind="stable")
    x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    return fit(x[order], table.column("quality").to_numpy()[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1; higher: label 1 is likelier) of every document.

    A null text counts as empty; repeated rows keep their own scores, and an
    empty table gives no rows.
    """

    def score(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(features(batch.column("text"))))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: AdditiveModel, least: float = 0.5) -> DataFrame:
    """The rows of docs, with all their columns, that score at least `least`."""

    def choose(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(features(batch.column("text"))) >= least))

    return docs.mapInArrow(choose, docs.schema)
