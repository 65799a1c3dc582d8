"""Collocations: phrases whose words stand together more often than apart.

Phrases are counted by prefix-free parsing. Words whose hash is small cut each
piece of text into chunks, so equal passages give equal chunks wherever they
stand. With each chunk go the first words of the next one, and only phrases
that start in the chunk itself count there, so each occurrence counts once.
Equal chunks are counted first. Phrases are then taken from each distinct chunk
once and weighted with its frequency.

Most pairs of words in a corpus are rare, and no phrase around a rare pair can
be frequent. A first pass counts hashed pairs and marks the frequent ones in a
bitmap of fixed size, so that few other phrases are ever written out. The
bitmap only saves work: a false mark costs a count that is dropped later.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.scratch import staged
from rankflow.llm.words import Words, scramble, slices

#: One word in so many begins a chunk.
WORDS_A_CHUNK = 16
#: Words of chunks whose phrases are counted together before they are shuffled.
WORDS_AT_ONCE = 1 << 18
#: Bits of the bitmap of frequent pairs (16 MB), which come in blocks of BLOCK_BITS.
MARK_BITS, BLOCK_BITS = 27, 16

BLANK, BREAK = ord(" "), ord("\n")
#: Each byte as it counts: A-Z in lower case, tabs as blanks, and marks that end a piece as line breaks.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[ord("\t")] = BLANK
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
_IN_WORD = (_PLAIN != BLANK) & (_PLAIN != BREAK)
_BREAKS = _PLAIN == BREAK
_CHUNK_WORD = np.arange(256) != BLANK

CHUNKS = "lang string, chunk string, ahead string"
COUNTS = "lang string, size int, phrase string, n long"


def _pieces(words: Words) -> np.ndarray:
    """For each word, and one past the last, whether it begins a piece."""
    breaks = np.searchsorted(np.flatnonzero(_BREAKS[words.data]), words.start)
    new = np.ones(len(words.start) + 1, bool)
    new[1:-1] = np.diff(breaks) > 0
    new[words.rows] = True
    return new


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return scramble(first * np.uint64(3) + second) >> np.uint64(16)


def _hashed_pairs(batches):
    for batch in slices(batches):
        words = Words(batch.column("text"), _IN_WORD)
        inner = ~_pieces(words)[1:-1]
        keys, n = np.unique(_pair_keys(words.hash[:-1][inner], words.hash[1:][inner]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], names=["key", "n"])


def _mark_blocks(batches):
    """Keys, sorted by block, to the marked bits of each block."""
    blocks = {}
    for batch in batches:
        bits = batch.column("bit").to_numpy()
        for block in np.unique(bits >> BLOCK_BITS):
            marks = blocks.setdefault(int(block), np.zeros(1 << BLOCK_BITS, bool))
            marks[bits[bits >> BLOCK_BITS == block] & ((1 << BLOCK_BITS) - 1)] = True
    for block, marks in blocks.items():
        yield pa.RecordBatch.from_pylist([{"block": block, "marks": np.packbits(marks).tobytes()}])


def _frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap, by the hash of a pair, that marks all pairs that occur `least` times."""
    pairs = texts.mapInArrow(_hashed_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    bits = pairs.where(F.col("n") >= least).select((F.col("key") % (1 << MARK_BITS)).alias("bit"))
    spread = bits.repartition(16, F.shiftright("bit", BLOCK_BITS))
    marks = np.zeros(1 << MARK_BITS >> 3, np.uint8)
    for row in spread.mapInArrow(_mark_blocks, "block long, marks binary").collect():
        marks[row.block << BLOCK_BITS >> 3 : (row.block + 1) << BLOCK_BITS >> 3] = np.frombuffer(row.marks, np.uint8)
    return marks


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    large = offsets[-1] >= 1 << 31
    kind, width = (pa.large_string(), np.int64) if large else (pa.string(), np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(width)), pa.py_buffer(data)])


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given byte spans, which may overlap, as strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    return _strings(data[np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])], offsets)


def _cut(batches, longest: int):
    """Texts to chunks and the words ahead of them; words are parted by one blank."""
    for batch in slices(batches):
        words = Words(batch.column("text"), _IN_WORD)
        n = len(words.start)
        if not n:
            continue
        new_piece = _pieces(words)
        keep = _IN_WORD[words.data]
        keep[words.end[:-1][~new_piece[1:-1]]] = True  # a blank behind each word that another one follows
        text = _PLAIN[words.data[keep]]
        size = words.end - words.start
        start = np.concatenate([[0], np.cumsum(size + ~new_piece[1:])])
        first = np.flatnonzero(new_piece[:-1] | (words.hash < np.uint64((1 << 64) // WORDS_A_CHUNK)))
        after = np.append(first[1:], n)
        piece_ends = np.flatnonzero(new_piece)
        piece_end = piece_ends[np.searchsorted(piece_ends, first, "right")]
        ahead = np.minimum(after + longest - 1, piece_end)
        last = np.where(ahead > after, start[ahead - 1] + size[ahead - 1], start[after])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("lang").take(pa.array(words.row[first])),
                _strings(text, start[np.append(first, n)]).cast(pa.string()),
                _spans(text, start[after], last).cast(pa.string()),
            ],
            names=["lang", "chunk", "ahead"],
        )


def _gathered(batches):
    """Record batches joined until they hold many words, so that more equal phrases meet."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows * WORDS_A_CHUNK
        if size >= WORDS_AT_ONCE:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _summed(ids: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums by id, with the place of one row of each id, and for each row the place of its id."""
    _, at, back = np.unique(ids, return_index=True, return_inverse=True)
    sums = np.zeros(len(at), np.int64)
    np.add.at(sums, back, n)
    return at, back, sums


def _count(batches, longest: int, marks):
    """Distinct chunks to weighted counts of their phrases; size 0 counts all words."""
    for batch in _gathered(batches):
        weight = batch.column("n").to_numpy()
        text = pc.binary_join_element_wise(batch.column("chunk"), batch.column("ahead"), "")
        found = pc.split_pattern(text, " ")
        size = pc.list_value_length(found).to_numpy()
        own = size - 1 - pc.count_substring(batch.column("ahead"), " ").to_numpy()
        own += pc.equal(batch.column("ahead"), "").to_numpy(zero_copy_only=False)
        word = found.flatten().dictionary_encode()
        lang = batch.column("lang").dictionary_encode()
        code, lang_code = word.indices.to_numpy().astype(np.int64), lang.indices.to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        owned = place < own[row]

        def counted(k, at, ids):
            one, ids_at, sums = _summed(ids, weight[row[at]])
            at = at[one]
            parts = [word.dictionary.take(pa.array(code[at + i])) for i in range(k)]
            phrase = pc.binary_join_element_wise(*parts, " ") if k else pa.nulls(len(at), pa.string())
            langs = lang.dictionary.take(pa.array(lang_code[row[at]]))
            sizes = pa.array(np.full(len(at), k, np.int32))
            return ids_at, pa.RecordBatch.from_arrays([langs, sizes, phrase, pa.array(sums)], names=["lang", "size", "phrase", "n"])

        at = np.flatnonzero(owned)
        yield counted(0, at, lang_code[row[at]])[1]
        ids, out = counted(1, at, lang_code[row[at]] * len(word.dictionary) + code[at])
        yield out
        hashed = Words(word.dictionary, _CHUNK_WORD).hash
        bit = _pair_keys(hashed[code[:-1]], hashed[code[1:]]) % np.uint64(len(marks) << 3)
        marked = np.append((marks[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 > 0, False)
        for k in range(2, longest + 1):
            on = marked[at + k - 2] & (place[at] + k <= size[row[at]])
            at, ids = at[on], ids[on]
            ids, out = counted(k, at, ids * len(word.dictionary) + code[at + k - 1])
            yield out


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Occurrences of all phrases of up to `longest` words in the texts of each language.

    docs: lang and text. Returns lang, size, phrase and n, for phrases that occur
    `least` times or more; the row of size 0 counts all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    marks = _frequent_pairs(texts.select("text"), least)
    chunks = texts.mapInArrow(partial(_cut, longest=longest), CHUNKS)
    distinct = chunks.groupBy("lang", "chunk", "ahead").agg(F.count(F.lit(1)).alias("n"))
    counts = distinct.mapInArrow(partial(_count, longest=longest, marks=marks), COUNTS)
    totals = counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return totals.where((F.col("n") >= least) | (F.col("size") == 0))


def _first_of_each(table: DataFrame, group: str, order: list, top: int) -> DataFrame:
    """The first `top` rows of each group, numbered from 1 in column rank.

    One sort spreads all rows over tasks by their order. A row's rank is its
    place in its task plus the rows of its group in earlier tasks, so that a
    group that holds most rows needs no task of its own.
    """
    parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group), *order]
    placed = table.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    placed = staged(placed.withColumn("_place", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")
    offsets = sizes.select(group, "_part", (before - F.col("_first") + 1).alias("_offset"), before.alias("_before"))
    found = placed.join(offsets.where(F.col("_before") < top), [group, "_part"])
    found = found.withColumn("rank", F.col("_place") + F.col("_offset")).where(F.col("rank") <= top)
    return found.select("rank", *table.columns)


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, within: int = 50) -> DataFrame:
    """The `top` phrases of each language whose words are most bound to each other.

    docs: lang (null counts as und) and text (null is empty); other columns are
    left aside. A-Z count as lower case. Phrases are runs of 2 to `longest` words
    between blanks and tabs that cross none of the marks . , ; : ! ? and no line
    break, and that occur `least` times or more (a). Cut in two, a phrase scores
    floor(1000000 a a / (l r)), where l and r are the occurrences of its parts; the
    cut with the lowest score counts, then the first one. A phrase is left out if a
    longer one that holds it has at least `within` percent of its occurrences.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score,
    ordered by score, a (highest first) and phrase. Texts without words, and empty
    tables, add no rows.
    """
    counts = staged(phrase_counts(docs, longest, least), "phrase-counts")
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    known = counts.where("size > 0").select("lang", "phrase", "n")
    wide = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    cuts = wide.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    exact = "(1000000 * CAST(a AS DECIMAL(19, 0)) * CAST(a AS DECIMAL(19, 0)))"
    score = F.expr(f"{exact} div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    words = F.split("phrase", " ")
    runs = wide.where("size > 2").select("lang", "a", "size", words.alias("words"), F.explode(F.expr("sequence(2, size - 1)")).alias("m"))
    runs = runs.select("lang", "a", "words", "m", F.explode(F.expr("sequence(1, size - m + 1)")).alias("at"))
    inner = runs.select("lang", "a", F.array_join(F.slice("words", F.col("at"), F.col("m")), " ").alias("phrase"))
    held = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < within * F.col("a"), F.lit(True)))

    best = _first_of_each(free.drop("longer"), "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
