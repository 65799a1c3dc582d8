"""Benchmark passages in training texts, found through an FM-index per shard.

Documents are indexed by the shard: the words that occur in the benchmark
become symbols, and runs too short to hold a searched phrase are left out. All
phrases are searched at once, backwards, by ranks in a wavelet matrix over the
index's last column. Sampled suffix positions then locate the occurrences, and
overlapping ones merge into the spans to remove.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.phrases import Vocabulary, known_runs
from rankflow.llm.scratch import staged
from rankflow.llm.words import ALPHANUMERIC, Words, hash_words, slices

#: Words in a searched phrase; a shorter item is one phrase.
PHRASE_WORDS = 10
#: Every so many-th position of a run is sampled in the index.
SAMPLED = 8
#: Symbols and documents in a shard's index, about.
SHARD_SYMBOLS, SHARD_ROWS = 2_000_000, 100_000
#: Phrases of so many bytes of benchmark text are searched at once; they are sent to every executor.
BENCHMARK_BYTES = 32 << 20


class Phrases:
    """The distinct phrases of the benchmark's items, as rows of symbols by length, and who has them."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = PHRASE_WORDS):
        hashed = hash_words([text or "" for _, text in items], ALPHANUMERIC)
        self.words = Vocabulary(hashed)
        self.ids = sorted({item for item, _ in items if item is not None})
        number = {item: i for i, item in enumerate(self.ids)}
        windows: dict[tuple, set] = {}
        for (item, _), words in zip(items, hashed, strict=True):
            symbols = self.words.numbers(words).tolist()
            for at in range(max(len(symbols) - size, 0) + 1 if symbols else 0):
                windows.setdefault(tuple(symbols[at : at + size]), set()).update([number[item]] if item is not None else [])
        by_length: dict[int, list] = {}
        for window in windows:
            by_length.setdefault(len(window), []).append(window)
        self.searched = []
        for length, found in sorted(by_length.items()):
            owners = [sorted(windows[w]) for w in found]
            offsets = np.concatenate([[0], np.cumsum([len(o) for o in owners])]).astype(np.int64)
            self.searched.append((length, np.array(found), offsets, np.array([i for o in owners for i in o], np.int64)))
        self.least = min(by_length, default=0)


class FMIndex:
    """An index of runs of symbols from 1 up, each closed by a 0; the zeros differ and sort by place."""

    def __init__(self, text: np.ndarray, symbols: int):
        n, ends = len(text), np.flatnonzero(text == 0)
        rank = text + len(ends)
        rank[ends] = np.arange(len(ends))
        reach, longest = 1, int(np.diff(ends, prepend=-1).max())
        while reach < longest:
            after = np.append(rank[reach:], np.zeros(reach, rank.dtype))
            key = rank * (int(rank.max()) + n + 1) + after
            order = np.argsort(key, kind="stable")
            step = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = step
            reach *= 2
            if step[-1] == n - 1:
                break
        suffixes = np.argsort(rank, kind="stable")
        self.last = text[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        run_start = np.append(0, ends[:-1] + 1)
        since = np.arange(n) - np.repeat(run_start, np.diff(ends, prepend=-1))
        self.sample = np.where(since[suffixes] % SAMPLED == 0, suffixes, -1)
        self.levels = []
        column = self.last
        for bit in range(int(symbols).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            zeros_upto = np.concatenate([[0], np.cumsum(1 - ones)])
            self.levels.append((bit, zeros_upto))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes that put `symbol` before the first `at` suffixes end."""
        low = np.zeros_like(at)
        for bit, zeros_upto in self.levels:
            one = (symbol >> bit) & 1 == 1
            zero_low, zero_at = zeros_upto[low], zeros_upto[at]
            low = np.where(one, zeros_upto[-1] + low - zero_low, zero_low)
            at = np.where(one, zeros_upto[-1] + at - zero_at, zero_at)
        return self.before[symbol] + at - low

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of all patterns: the pattern's row, and the position in the text."""
        which = np.arange(len(patterns))
        low, high = self.before[patterns[:, -1]], self.before[patterns[:, -1] + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            some = low < high
            which, low, high = which[some], low[some], high[some]
            symbol = patterns[which, column]
            low, high = self.step(symbol, low), self.step(symbol, high)
        count = high - low
        which = np.repeat(which, count)
        row = np.repeat(low - np.concatenate([[0], np.cumsum(count)])[:-1], count) + np.arange(len(which))
        place, walked = np.full(len(row), -1), 0
        todo = np.arange(len(row))
        while len(todo):
            known = self.sample[row[todo]]
            done = known >= 0
            place[todo[done]] = known[done] + walked
            todo = todo[~done]
            row[todo] = self.step(self.last[row[todo]], row[todo])
            walked += 1
        return which, place


def _spans(first: list[np.ndarray], last: list[np.ndarray], owner: np.ndarray, follows: np.ndarray, rows: int):
    """List columns of where runs of hit words begin and end, in each of some measures."""
    new = ~follows
    end = np.append(new[1:], True)[: len(new)]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=rows))]).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, x.astype(np.int32)) for a, b in zip(first, last, strict=True) for x in (a[new], b[end])]


class _Shard:
    def __init__(self, phrases: Phrases):
        self.phrases, self.ids, self.texts, self.counts, self.parts = phrases, [], [], [], []
        self.rows = self.symbols = self.runs = 0

    def add(self, batch: pa.RecordBatch) -> None:
        words = Words(batch.column("text"), ALPHANUMERIC)
        numbers = self.phrases.words.numbers(words.hash)
        at, run = known_runs(numbers, words.row, max(self.phrases.least, 1))
        row = words.row[at]
        begin = words.offsets[row]
        self.parts.append((numbers[at], run + self.runs, row + self.rows, at - words.rows[row], words.start[at] - begin, words.end[at] - begin))
        self.runs += int(run[-1]) + 1 if len(run) else 0
        self.symbols += len(at)
        self.rows += batch.num_rows
        self.ids.append(batch.column("doc_id"))
        self.texts.append(batch.column("text_hash"))
        self.counts.append(words.counts)

    def result(self) -> pa.RecordBatch:
        number, run, row, word, start, end = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        at = np.arange(len(number)) + run
        hit = np.zeros(len(number) + 1, np.int64)
        pairs = [np.zeros(0, np.int64)]
        items = len(self.phrases.ids)
        if len(number):
            text = np.zeros(len(number) + self.runs, np.int64)
            text[at] = number
            index = FMIndex(text, len(self.phrases.words))
            place_of = np.cumsum(text > 0) - 1
            for length, patterns, offsets, owners in self.phrases.searched:
                which, place = index.find(patterns)
                place = place_of[place]
                np.add.at(hit, place, 1)
                np.add.at(hit, place + length, -1)
                have = np.diff(offsets)[which]
                item = owners[np.repeat(offsets[which] - np.concatenate([[0], np.cumsum(have)])[:-1], have) + np.arange(have.sum())]
                pairs.append(np.unique(np.repeat(row[place], have) * items + item))
        found = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
        follows = np.zeros(len(found), bool)
        follows[1:] = (np.diff(found) == 1) & (np.diff(run[found]) == 0)
        pair = np.unique(np.concatenate(pairs))
        offsets = np.searchsorted(pair, np.arange(self.rows + 1) * max(items, 1)).astype(np.int32)
        names = pa.array(self.phrases.ids, pa.string()).take(pa.array(pair % max(items, 1)))
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays(self.ids),
                pa.concat_arrays(self.texts),
                pa.array(np.concatenate(self.counts), pa.int64()),
                pa.array(np.bincount(row[found], minlength=self.rows), pa.int64()),
                pa.ListArray.from_arrays(offsets, names),
                *_spans([start[found], word[found]], [end[found], word[found] + 1], row[found], follows, self.rows),
            ],
            ["doc_id", "text_hash", "n_words", "n_hit", "items", "cut_start", "cut_end", "first_word", "end_word"],
        )


def _search(docs: DataFrame, phrases) -> DataFrame:
    """What each document has of some broadcast phrases, also with its runs of hit words counted in words."""

    def search(batches):
        shard = _Shard(phrases.value)
        for batch in slices(batches):
            shard.add(batch)
            if shard.symbols >= SHARD_SYMBOLS or shard.rows >= SHARD_ROWS:
                yield shard.result()
                shard = _Shard(phrases.value)
        if shard.rows:
            yield shard.result()

    schema = (
        "doc_id long, text_hash long, n_words long, n_hit long, items array<string>, "
        "cut_start array<int>, cut_end array<int>, first_word array<int>, end_word array<int>"
    )
    return docs.selectExpr("cast(doc_id as long) doc_id", "text", "xxhash64(text) text_hash").mapInArrow(search, schema)


def _joined(runs):
    """SQL expression: runs of hit words, with those that meet or overlap made one."""

    def add(done, run):
        last = F.element_at(done, -1)
        longer = F.struct(
            last["first_word"].alias("first_word"),
            F.greatest(last["end_word"], run["end_word"]).alias("end_word"),
            last["cut_start"].alias("cut_start"),
            F.greatest(last["cut_end"], run["cut_end"]).alias("cut_end"),
        )
        before = F.slice(done, 1, F.size(done) - 1)
        meets = (F.size(done) > 0) & (run["first_word"] <= F.try_element_at(done, F.lit(-1))["end_word"])
        return F.when(meets, F.concat(before, F.array(longer))).otherwise(F.concat(done, F.array(run)))

    none = F.lit([]).cast("array<struct<first_word:int,end_word:int,cut_start:int,cut_end:int>>")
    return F.aggregate(F.array_sort(runs), none, add)


def _merged(found: DataFrame, parts: int) -> DataFrame:
    """One row per document from its rows of all parts. Repeated rows have equal results and keep their number."""
    runs = F.arrays_zip("first_word", "end_word", "cut_start", "cut_end")
    rows = found.groupBy("doc_id", "text_hash", "n_words").agg(
        (F.count(F.lit(1)) / parts).cast("int").alias("rows"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.flatten(F.collect_set(runs)).alias("runs"),
    )
    rows = rows.withColumn("runs", _joined("runs")).withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["end_word"] - run["first_word"])
    return rows.withColumn("n_hit", hit).withColumns({c: F.col(f"runs.{c}") for c in ("cut_start", "cut_end")})


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS, at_once: int = BENCHMARK_BYTES) -> DataFrame:
    """Where documents repeat `size` consecutive words of a benchmark item.

    docs: doc_id and text; benchmark: item_id and text; other columns are left
    aside. Words are runs of letters, digits and non-ASCII characters, and A-Z
    count as lower case. An item of fewer than `size` words, but not none, is
    searched as a whole. Null texts have no words; items with a null id are
    searched but not named. Repeated rows keep their own results.

    A benchmark of more than about `at_once` bytes is searched in parts, one
    after another, each of which reads the documents again.

    Returns one row per document: doc_id, n_words, n_hit (words inside any
    occurrence), items (distinct item ids as text), and cut_start and cut_end
    (the merged spans, in bytes of the UTF-8 text). An empty document table
    gives no rows, an empty benchmark no hits.
    """
    volume = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-volume // at_once))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    tables = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([(r[0], r[1]) for r in own.collect()], size))
        found = _search(docs, phrases)
        if parts > 1:
            found = staged(found, "benchmark-hits")
            phrases.destroy()
        tables.append(found)
    found = tables[0] if parts == 1 else _merged(functools.reduce(DataFrame.unionByName, tables), parts)
    return found.select("doc_id", "n_words", "n_hit", "items", "cut_start", "cut_end")
