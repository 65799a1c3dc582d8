"""Token ids in compact binary blocks.

Documents are tokenised in a given order, each followed by an end id. The
ids are cut into blocks that are coded on their own: every block starts with
an empty model, and each has its own checksum.

Three predictions of the next id are mixed: what last followed the last two
ids, what last followed the last id, and how frequent each id is in the group
of blocks. How far the first two are trusted follows their success so far in
the block. The mixed probabilities drive a range coder. The blocks of a group
are coded side by side: each step handles one id of every block.

A file row holds one group: the documents' ids and lengths, the frequencies,
and the blocks' words of code. All arithmetic is on integers, so every machine
reads the files alike.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.llm.words import SPACED, Words, slices

#: Ids in a block, and about so many in a group.
BLOCK_IDS, GROUP_IDS = 1024, 2 << 20
#: Slots of the table that remembers what followed a context, for each order.
SLOTS = 512
#: Probabilities are shares of 2**28; frequencies of single ids are shares of 2**16.
TOTAL, PARTS = 1 << 28, 1 << 16
#: Trust in a prediction runs from 0 to 2**12 and then takes up to 3/8 of the total.
_SURE, _SHARE = 1 << 12, 3 * TOTAL // (8 << 12)
#: Added to all trust, so that no prediction is ruled out.
_LEAST = 1 << 5
_U = np.uint64
_TOP, _BOTTOM = _U(1 << 48), _U(1 << 32)


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Parts of 2**16 for each id below 2**16, in proportion to its count and at least 1 if it occurs."""
    count = np.bincount(ids, minlength=PARTS)
    room = PARTS - np.count_nonzero(count)
    parts = count * room // max(len(ids), 1) + (count > 0)
    if len(ids):
        parts[count.argmax()] += PARTS - parts.sum()
    return parts


class _Model:
    """Predicted ids and their shares for the next id of each block."""

    def __init__(self, blocks: int):
        self.after = np.zeros(blocks * 2 * SLOTS, np.uint16)
        self.base = np.arange(blocks) * 2 * SLOTS
        self.one, self.two = self.base.copy(), self.base + SLOTS
        self.last = np.zeros(blocks, np.int64)
        self.trust_one, self.trust_two = np.full((2, blocks), _SURE >> 3)

    def narrow(self, blocks: int) -> None:
        """Go on with the first blocks only; the others have ended."""
        for name, value in vars(self).items():
            if name != "after":
                setattr(self, name, value[:blocks])

    def predict(self):
        """The ids that orders 2 and 1 predict, and where their shares of the total end."""
        end = (self.trust_two + _LEAST) * _SHARE
        return self.after[self.two], self.after[self.one], end, end + (self.trust_one + _LEAST) * _SHARE

    def learn(self, symbol: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        self.trust_two += (by_two * _SURE - self.trust_two) >> 4
        self.trust_one += (by_one * _SURE - self.trust_one) >> 4
        self.after[self.two] = self.after[self.one] = symbol
        self.one = self.base + (symbol & SLOTS - 1)
        self.two = self.base + ((self.last * 181 + symbol * 7 & SLOTS - 1) + SLOTS)
        self.last = symbol


def _settled(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Blocks with 16 bits of code ready; where a narrow span meets a carry, it is cut there."""
    ready = (low ^ (low + span)) < _TOP
    narrow = span < _BOTTOM
    if narrow.any():
        narrow &= ~ready
        span[narrow] = (~low[narrow] + _U(1)) & (_BOTTOM - _U(1))
        ready |= narrow
    return ready


def _advance(low, span, move) -> None:
    """Shift out settled code; move(which, their code) takes it."""
    ready = np.flatnonzero(_settled(low, span))
    while len(ready):
        own, width = low[ready], span[ready]
        move(ready, own)
        own <<= _U(16)
        width <<= _U(16)
        more = _settled(own, width)
        low[ready], span[ready] = own, width
        ready = ready[more]


def encode(ids: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code ids below 2**16: the number of 16-bit words of each block, and all words."""
    blocks, rest = -(-len(ids) // BLOCK_IDS), len(ids) % BLOCK_IDS
    block = np.zeros(blocks * BLOCK_IDS, np.uint16)
    block[: len(ids)] = ids
    block = np.ascontiguousarray(block.reshape(blocks, BLOCK_IDS).T)
    before = np.cumsum(parts) - parts
    out, used = np.zeros((blocks, BLOCK_IDS * 2 + 8), np.uint16), np.zeros(blocks, np.int64)
    model, low, span = _Model(blocks), np.zeros(blocks, _U), np.full(blocks, _U((1 << 64) - 1), _U)

    def move(which, code):
        out[which, used[which]] = code >> _U(48)
        used[which] += 1

    for step in range(BLOCK_IDS if len(ids) > BLOCK_IDS else len(ids)):
        if rest and step == rest:
            model.narrow(blocks - 1)
        live = len(model.last)
        symbol = block[step, :live].astype(np.int64)
        two, one, end_two, end_one = model.predict()
        by_two, by_one = two == symbol, one == symbol
        unit = (TOTAL - end_one) >> 16
        later = by_one & ~by_two
        start = np.where(later, end_two, end_one + before[symbol] * unit)
        size = np.where(later, end_one - end_two, parts[symbol] * unit)
        start = np.where(by_two, 0, start).astype(_U)
        size = np.where(by_two, end_two, size).astype(_U)
        part = span[:live] >> _U(28)
        low[:live] += start * part
        np.multiply(size, part, out=span[:live])
        _advance(low[:live], span[:live], move)
        model.learn(symbol, by_two, by_one)
    for _ in range(4):
        move(slice(None) if not blocks else np.arange(blocks), low)
        low <<= _U(16)
    return used, out[np.arange(out.shape[1]) < used[:, None]]


def decode(count: int, parts: np.ndarray, used: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The `count` ids that `encode` made these words from."""
    blocks, rest = len(used), count % BLOCK_IDS
    before = np.cumsum(parts) - parts
    holder = np.repeat(np.arange(PARTS), parts)
    at = np.cumsum(used) - used
    words = np.append(words, np.zeros(8, np.uint16)).astype(_U)
    code = np.zeros(blocks, _U)
    for _ in range(4):
        code = (code << _U(16)) | words[at]
        at += 1
    block = np.zeros((BLOCK_IDS, blocks), np.uint16)
    model, low, span = _Model(blocks), np.zeros(blocks, _U), np.full(blocks, _U((1 << 64) - 1), _U)

    def move(which, _):
        code[which] = (code[which] << _U(16)) | words[at[which]]
        at[which] += 1

    for step in range(BLOCK_IDS if count > BLOCK_IDS else count):
        if rest and step == rest:
            model.narrow(blocks - 1)
        live = len(model.last)
        two, one, end_two, end_one = model.predict()
        part = span[:live] >> _U(28)
        value = ((code[:live] - low[:live]) // part).astype(np.int64)
        unit = (TOTAL - end_one) >> 16
        symbol = holder[np.clip((value - end_one) // unit, 0, PARTS - 1)]
        in_two, in_one = value < end_two, value < end_one
        symbol = np.where(in_two, two, np.where(in_one, one, symbol))
        by_two, by_one = two == symbol, one == symbol
        start = np.where(in_two, 0, np.where(in_one, end_two, end_one + before[symbol] * unit)).astype(_U)
        size = np.where(in_two, end_two, np.where(in_one, end_one - end_two, parts[symbol] * unit)).astype(_U)
        low[:live] += start * part
        np.multiply(size, part, out=span[:live])
        _advance(low[:live], span[:live], move)
        model.learn(symbol, by_two, by_one)
        block[step, :live] = symbol
    return block.T.ravel()[:count]


class WordTokenizer:
    """Tokenises texts, through their distinct words where that gives the same ids.

    It does for tokenizers that drop white space and never join what it parts,
    which a short text tells. Ids of known words are kept, up to `limit` words.
    """

    SAMPLE = "Some  words,\tapart\n by white space. "
    ALPHABET = "AbCdEfGhIjKlMnOpQrStUvWxYz"
    #: Words to part others with; one that the tokenizer keeps as one id is used.
    DIVIDERS = ("marmalade", "saxophone", "window")

    def __init__(self, definition: str, limit: int = 2 << 20):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_str(definition), limit
        if self.tokenizer.get_vocab_size() > PARTS:
            raise ValueError(f"ids must lie below {PARTS}")
        whole, *apart = self._ids([self.SAMPLE, *self.SAMPLE.split()])
        self.by_word = whole == [i for ids in apart for i in ids]
        cases = (self.ALPHABET, " ".join(self.ALPHABET))
        self.exact = self._ids([c.lower() for c in cases]) != self._ids([c.swapcase() for c in cases])
        found = zip(self.DIVIDERS, self._ids(list(self.DIVIDERS)), strict=True)
        self.divider, self.divider_id = next(((word, ids[0]) for word, ids in found if len(ids) == 1), (None, None))
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _flat_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each has."""
        found = self._ids(texts)
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint16, int(size.sum())), size

    def _word_ids(self, words: list[str], together: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """As `_flat_ids`, but faster: words are tokenised in lines, with a divider after each.

        Words that hold the divider's id themselves make a line ambiguous, and
        then all are tokenised one by one.
        """
        if self.divider is None:
            return self._flat_ids(words)
        lines = [words[i : i + together] for i in range(0, len(words), together)]
        ids, size = self._flat_ids([f" {self.divider} ".join([*line, ""]) for line in lines])
        ends = np.flatnonzero(ids == self.divider_id)
        line = np.repeat(np.arange(len(lines)), size)[ends]
        if not np.array_equal(np.bincount(line, minlength=len(lines)), [len(x) for x in lines]):
            if together > 1:
                half = len(words) // 2
                parts = [self._word_ids(x, together // 4) for x in (words[:half], words[half:]) if x]
                return tuple(np.concatenate(x) for x in zip(*parts, strict=True))
            return self._flat_ids(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _forget(self) -> None:
        """Known words by ascending hash: where their ids start in `ids`, and how many they are."""
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint16)
        self.start, self.size = np.zeros((2, 0), np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, size = self._word_ids(words)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, and the offsets of its rows; null is empty."""
        if not self.by_word:
            ids, size = self._flat_ids(column.fill_null("").to_pylist())
            return ids, np.concatenate([[0], np.cumsum(size)])
        words = Words(column, SPACED, self.exact)
        wanted, first, kind = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self._forget()
        at = np.searchsorted(self.hashes, wanted)
        known = np.append(self.hashes, np.uint64(0))[at] == wanted
        known &= at < len(self.hashes)
        if not known.all():
            raw, first = words.data.tobytes(), first[~known]
            spans = zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)
            self._learn(wanted[~known], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, wanted)
        start, size = self.start[at][kind].astype(np.int64), self.size[at][kind]
        upto = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        place = np.repeat(start - upto[:-1], size) + np.arange(upto[-1])
        return self.ids[place], upto[words.rows]


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer with the words it knows, kept for the next task of the same worker."""
    return WordTokenizer(definition)


def _checks(ids: np.ndarray) -> np.ndarray:
    """A checksum for each block of ids."""
    raw = memoryview(ids.astype("<u2").tobytes())
    return np.array([zlib.crc32(raw[i : i + 2 * BLOCK_IDS]) for i in range(0, len(raw), 2 * BLOCK_IDS)], np.int64)


FILE_ROW = (
    "part int, place int, doc_ids array<long>, sizes array<long>, known array<int>, parts array<int>, "
    "words array<int>, code binary, checks array<long>"
)


def _pack(part: int, place: int, doc_ids: list[pa.Array], sizes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(ids)
    parts = frequencies(flat)
    used, words = encode(flat, parts)
    known = np.flatnonzero(parts)
    lists = [pa.concat_arrays(doc_ids), np.concatenate(sizes), known.astype(np.int32), parts[known].astype(np.int32), used.astype(np.int32)]
    columns = [pa.array([part], pa.int32()), pa.array([place], pa.int32())]
    columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
    checks = _checks(flat)
    columns += [pa.array([words.astype("<u2").tobytes()], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(checks)], pa.int32()), checks)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in FILE_ROW.split(", ")])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, order: Sequence[str] = ("doc_id",)) -> None:
    """Tokenise all documents and write their ids to a new folder, in ascending order of the `order` columns.

    docs: doc_id and text; other columns are left aside. tokenizer: the JSON
    definition of a tokenizer of the tokenizers library, with ids below 2**16.
    Each document's ids are followed by `end_id`, also if its text is null or
    empty. Rows that `order` leaves equal are all written, by doc_id and then
    text. An empty table writes a folder without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches):
        words, part, place = _tokenizer(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, sizes, ids, held = [], [], [], 0
        for batch in slices(batches):
            found, offsets = words.encode(batch.column("text"))
            doc_ids.append(batch.column("doc_id"))
            sizes.append(np.diff(offsets) + 1)
            ids.append(np.insert(found, offsets[1:], end_id))
            held += len(ids[-1])
            if held >= GROUP_IDS:
                yield _pack(part, place, doc_ids, sizes, ids)
                doc_ids, sizes, ids, held, place = [], [], [], 0, place + 1
        if held:
            yield _pack(part, place, doc_ids, sizes, ids)

    keys = [f"_order{i}" for i in range(len(order))]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[F.col(c).alias(k) for c, k in zip(order, keys, strict=True)])
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "doc_id", "text").select("doc_id", "text")
    rows.mapInArrow(pack, FILE_ROW).write.parquet(path)


def read_ids(row: dict) -> np.ndarray:
    """The ids of one file row; a wrong checksum is an error."""
    parts = np.zeros(PARTS, np.int64)
    parts[row["known"]] = row["parts"]
    ids = decode(int(np.sum(row["sizes"])), parts, np.asarray(row["words"], np.int64), np.frombuffer(row["code"], "<u2"))
    if not np.array_equal(_checks(ids), row["checks"]):
        raise ValueError(f"a checksum is wrong in part {row['part']}, place {row['place']}")
    return ids


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    groups = spark.read.schema(FILE_ROW).parquet(path)
    totals = groups.select("part", "place", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = totals.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_file"))
    before = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = totals.select("part", "place", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_group"))

    def unpack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                row = {k: v.values.to_numpy(zero_copy_only=False) if isinstance(v, pa.ListScalar) else v.as_py() for k, v in row.items()}
                raw = memoryview(read_ids(row).astype("<u4").tobytes())
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                columns = [np.full(n, row["part"], np.int32), np.full(n, row["place"], np.int32), batch.column("doc_ids")[i].values, starts, row["sizes"], np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "place", "doc_id", "_in_group", "n_tokens", "ids_crc32"])

    read = groups.mapInArrow(unpack, "part int, place int, doc_id long, _in_group long, n_tokens long, ids_crc32 long")
    return (
        read.join(inside, ["part", "place"])
        .join(files, "part")
        .select("doc_id", (F.col("_in_group") + F.col("_group") + F.col("_file")).alias("start"), "n_tokens", "ids_crc32")
    )
