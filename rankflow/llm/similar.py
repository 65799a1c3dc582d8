"""Documents with nearly the same word runs, by T-occurrence search.

Documents are sets of word shingles. Similar sets differ in few shingles, so if
all sets are cut into enough parts by hash, one part is equal in both. Each
part that several documents share brings them to a block, led by the smallest
of them. In a block, an inverted list for each shingle tells who has it. A
search for a document merges its short lists, keeps whoever can still reach the
overlap it needs, and looks those up in the long lists by binary search.
Similarities are exact, and no similar pair is missed.

Equal sets are searched once. Large blocks are split into cells; whoever is not
linked to a cell's leader is then searched for in the other cells as well, in
chunks of the size of a cell, and after the outlines of both have been compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.components import components
from rankflow.llm.scratch import staged
from rankflow.llm.words import SPACED, Words, scramble, slices, whole_groups

#: Shingles in the sets of one cell, about.
CELL_SHINGLES = 2_000_000
#: Whole blocks of at most so many documents are screened by outlines before their texts are read.
SCREENED = 500
#: Bits that mark the documents to be read (4 MB at the most).
MARK_BITS = 1 << 25
#: Weighs a step of a binary search against one of merging lists.
PROBE_COST = 0.01


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 53-bit hashes in order, and the offsets of the texts."""
    values, offsets = Words(column, SPACED).shingles(size)
    row = np.repeat(np.arange(len(column)), np.diff(offsets)).astype(np.uint64)
    keys = np.sort((row << np.uint64(53)) | (values >> np.uint64(11)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    upto = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(53))
    return keys & np.uint64((1 << 53) - 1), upto


def needed(count, percent: int):
    """The smallest overlap of a set of `count` with any set that is similar enough."""
    return -(-count * percent // 100)


def part_signatures(values: np.ndarray, offsets: np.ndarray, band: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, cut for partners whose smaller size lies in `band`, and their owners.

    Two similar sets differ in few shingles, so of one part more than that,
    one is equal in both. Spare parts make up for empty ones; a set with more
    empty parts than that also lists them. All sets that list an empty part
    meet there, so the spare ones exceed the expected number by far.
    """
    differ = np.floor((100 - percent) / percent * (100 / percent) ** (band + 1) + 1e-6).astype(np.int64)
    spare = differ // 8 + 6
    parts = np.where((band >= 0) & (differ > 0), differ + 1 + spare, 0)
    row = np.repeat(np.arange(len(band)), np.diff(offsets))
    used = parts[row] > 0
    row, values = row[used], values[used]
    part = (values.astype(np.float64) * (parts[row] / 2.0**53)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (part[1:] != part[:-1]))[: len(row)])
    content = np.add.reduceat(scramble(values), first) if len(first) else np.zeros(0, np.uint64)
    owner, part = row[first], part[first]
    empty = parts - np.bincount(owner, minlength=len(band))
    for doc in np.flatnonzero(empty > spare):
        more = np.setdiff1d(np.arange(parts[doc]), part[owner == doc])
        owner, part = np.append(owner, np.full(len(more), doc)), np.append(part, more)
        content = np.append(content, np.zeros(len(more), np.uint64))
    place = part.astype(np.uint64) * np.uint64(1 << 16) + band[owner].astype(np.uint64)
    return scramble(content + scramble(place)), owner


def _set_hashes(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Two hashes of each whole set."""
    sums = []
    for salt in (1, 2):
        upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(values * np.uint64(4) + np.uint64(salt)))])
        sums.append((upto[offsets[1:]] - upto[offsets[:-1]]).astype(np.int64))
    return sums


def _outlines(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A bitmap of each set with 2 to 4 bits a shingle: the bits at its shingles' last digits are on."""
    sizes = 1 << np.ceil(np.log2(np.maximum(np.diff(offsets), 32) / 4)).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    row = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    on = np.zeros(begin[-1] * 8, bool)
    # Digits are spread first, as sets are in the order of their hashes.
    on[begin[row] * 8 + (scramble(values) & (sizes[row] * 8 - 1).astype(np.uint64)).astype(np.int64)] = True
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(begin.astype(np.int32)), pa.py_buffer(np.packbits(on))])


def may_be_similar(counts: np.ndarray, outlines: list[bytes], percent: int, asked: np.ndarray | None = None) -> np.ndarray:
    """Whose outline allows a similar set among the others.

    A bit that is on in one outline only stands for a shingle that the other
    set lacks, so the overlap has an upper bound. The first set goes first.
    asked: the sets of which one must be in a pair; by default any.
    """
    least = min(map(len, outlines))
    rows = np.stack([np.bitwise_or.reduce(np.frombuffer(o, np.uint8).reshape(-1, least), axis=0) for o in outlines])
    kept = np.zeros(len(counts), bool)
    for i in range(len(counts)) if asked is None else np.flatnonzero(asked):
        if asked is not None or not kept[i]:
            mine, yours = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (rows[i] & ~rows, rows & ~rows[i]))
            overlap = np.minimum(counts[i] - mine, counts - yours)
            near = 100 * overlap >= percent * (counts[i] + counts - overlap)
            near[i] = False
            kept |= near
            kept[i] |= near.any()
    return kept


def _screen(percent: int):
    """Leave out members of small blocks that can have no similar set there."""

    def screen(batches):
        for group in whole_groups(batches, "block"):
            keys = group.column("block").to_numpy()
            edges = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            counts, kept = group.column("n").to_numpy(), np.ones(len(keys), bool)
            outlines, cells = group.column("outline").to_pylist(), group.column("cells").to_numpy()
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if end - start <= SCREENED and cells[start] == 1:
                    kept[start:end] = may_be_similar(counts[start:end], outlines[start:end], percent)
            # The leader names the block and stays with whoever does.
            leads = (group.column("leader").to_numpy() == group.column("doc").to_numpy())
            some = np.repeat(np.maximum.reduceat(kept, edges[:-1]), np.diff(edges))
            yield group.filter(pa.array(kept | (leads & some))).select(["leader", "cell", "cells", "doc"])

    return screen


def _screen_asked(percent: int):
    """Leave out whoever has no similar set among the documents it is to be compared with."""

    def screen(batches):
        for group in whole_groups(batches, "block"):
            keys = group.column("block").to_numpy()
            edges = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            counts, asked = group.column("n").to_numpy(), group.column("asked").to_numpy(zero_copy_only=False)
            outlines = group.column("outline").to_pylist()
            kept = [may_be_similar(counts[a:b], outlines[a:b], percent, asked[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield group.filter(pa.array(np.concatenate(kept))).select(["leader", "block", "doc", "asked"]).rename_columns(["leader", "cell", "doc", "asked"])

    return screen


def _describe(size: int):
    """Each document's number of shingles, two hashes of its set, and its outline."""

    def describe(batches):
        for batch in slices(batches):
            values, offsets = shingle_sets(batch.column("text"), size)
            columns = [np.diff(offsets), *_set_hashes(values, offsets)]
            columns = [batch.column("doc_id"), *map(pa.array, columns), _outlines(values, offsets)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "set_a", "set_b", "outline"])

    return describe


def _list_parts(size: int, percent: int):
    """The signatures of the parts of every set, once for equal sets met together."""

    def find(batches):
        for batch in slices(batches):
            values, offsets = shingle_sets(batch.column("text"), size)
            counts, (name, _) = np.diff(offsets), _set_hashes(values, offsets)
            # A set meets larger ones in its own size band, and smaller ones in theirs.
            own, least = (np.floor(np.log(np.maximum(n, 1)) / np.log(100 / percent)).astype(np.int64) for n in (counts, needed(counts, percent)))
            once = np.zeros(len(counts), bool)
            once[np.unique(name, return_index=True)[1]] = True
            for below in range(3):
                band = np.where(once & (own - below >= (least if below else 0)), own - below, -1)
                part, owner = part_signatures(values, offsets, band, percent)
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), pa.array(name[owner])], ["part", "name"])

    return find


def _follow_leaders(batches):
    """In the order of part and set: the first set that has a part, and every other one."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part, name = batch.column("part").to_numpy(), batch.column("name").to_numpy()
        if held:
            part, name = np.append(held[0], part), np.append(held[1], name)
        start = np.maximum.accumulate(np.where(np.append(True, part[1:] != part[:-1]), np.arange(len(part)), 0))
        lead = name[start]
        other = name != lead
        pairs = np.unique(np.stack([lead[other], name[other]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["lead", "name"])
        held = (part[-1:], lead[-1:])


class Block:
    """Inverted lists over the shingle sets of some documents."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.counts, self.offsets = np.diff(offsets), offsets
        owner = np.repeat(np.arange(len(self.counts)), self.counts)
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        self.list = np.empty(len(values), np.int64)
        self.list[order] = np.cumsum(np.concatenate([[0], sorted_values[1:] != sorted_values[:-1]])[: len(values)])
        self.owner = owner[order]
        self.start = np.searchsorted(self.list[order], np.arange((self.list.max() if len(values) else -1) + 2))
        self.places = self.list[order] * len(self.counts) + self.owner

    def search(self, doc: int, percent: int) -> np.ndarray:
        """The other documents that are similar enough to one."""
        lists = self.list[self.offsets[doc] : self.offsets[doc + 1]]
        length = self.start[lists + 1] - self.start[lists]
        least = int(needed(len(lists), percent))
        longest = int(length.max(initial=1))
        skipped = min(int(least / (PROBE_COST * np.log2(longest + 1) * len(lists) + 1)), least - 1) if longest > 64 else 0
        order = np.argsort(length, kind="stable")
        short, long = order[: len(lists) - skipped], order[len(lists) - skipped :]
        size = length[short]
        upto = np.cumsum(size)
        merged = self.owner[np.repeat(self.start[lists[short]] - upto + size, size) + np.arange(upto[-1])]
        overlap = np.bincount(merged, minlength=len(self.counts))
        found = np.flatnonzero(overlap >= least - skipped)
        found = found[found != doc]
        overlap = overlap[found]
        for one in lists[long]:
            wanted = one * len(self.counts) + found
            at = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            overlap = overlap + (self.places[at] == wanted)
        return found[100 * overlap >= percent * (self.counts[found] + len(lists) - overlap)]


def _join(block: Block, first: int, asked: np.ndarray | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each document of a block, named by one of them, and who is not near the first.

    asked: the documents to search for; by default the first, and all that are
    not near it. Two documents near the first need no search for each other.
    """
    group, apart = np.arange(len(block.counts)), np.ones(len(block.counts), bool)
    apart[first] = False

    def search(doc: int) -> np.ndarray:
        near = block.search(doc, percent)
        if len(near):
            joined = np.unique(group[np.append(near, doc)])
            group[np.isin(group, joined)] = joined[0]
        return near

    if asked is None:
        apart[search(first)] = False
    for doc in np.flatnonzero(apart if asked is None else asked):
        search(doc)
    return group, apart


def marked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Leave out most rows whose doc_id is not among the docs of another table.

    So a join of both need not shuffle them. The bitmap is of bounded size: a
    false mark only keeps a row that the join drops.
    """

    def place(column: str):
        return F.pmod(F.xxhash64(column), F.lit(MARK_BITS)) + 1

    bits = wanted.select(place("doc").alias("place"))
    marks = bits.groupBy(F.bitmap_bucket_number("place").alias("_block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_marks"))
    at = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(at / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    found = rows.withColumn("_block", F.bitmap_bucket_number(place("doc_id"))).join(F.broadcast(marks), "_block")
    return found.where(F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(at, F.lit(8)))), F.lit(2)) == 1).select(*rows.columns)


def _search_cells(cells: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Search in every cell. cells: leader, cell, doc and asked (null: whoever needs it)."""

    def search(batches):
        for group in whole_groups(batches, "block"):
            keys = group.column("block").to_numpy()
            edges = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            out = {"a": [], "b": [], "leader": []}
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                rows = group.slice(start, end - start)
                values, counts = [], []
                for part in slices([rows]):
                    found, offsets = shingle_sets(part.column("text"), size)
                    values.append(found)
                    counts.append(np.diff(offsets))
                block = Block(np.concatenate(values), np.concatenate([[0], np.cumsum(np.concatenate(counts))]))
                docs, leaders = rows.column("doc").to_numpy(), rows.column("leader").to_numpy()
                asked = rows.column("asked").to_numpy(zero_copy_only=False)
                first = int(np.argmax(docs == leaders))
                group_of, apart = _join(block, first, asked.astype(bool) if asked[0] is not None else None, percent)
                linked = np.flatnonzero(group_of != np.arange(len(docs)))
                out["a"] += docs[linked].tolist()
                out["b"] += docs[group_of[linked]].tolist()
                out["leader"] += [None] * len(linked)
                if asked[0] is None:
                    for doc in np.flatnonzero(apart):
                        out["a"].append(docs[doc])
                        out["b"].append(docs[doc])
                        out["leader"].append(leaders[doc])
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out.values()], list(out))

    texts = marked(texts, cells)
    rows = cells.join(texts, cells["doc"] == texts["doc_id"]).select(F.xxhash64("leader", "cell").alias("block"), "leader", "doc", "asked", "text")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(search, "a long, b long, leader long")


def similar_groups(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Group documents that are linked through similar ones.

    docs: doc_id and text; other columns are left aside. Words stand between
    ASCII white space, and A-Z count as lower case. A document's set is its
    distinct runs of `size` words, or its whole word sequence if shorter. Two
    documents link if their sets' Jaccard similarity is at least percent / 100.

    Returns one row per document: doc_id, n_shingles, and component_id, the
    smallest doc_id reachable by links. Null and empty texts have no shingles
    and no links. Rows of one doc_id count as one document with several texts.
    An empty table gives no rows.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    known = staged(texts.mapInArrow(_describe(size), "doc_id long, n long, set_a long, set_b long, outline binary"), "sets")
    sets = known.where("n > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc"), F.first("n").alias("n"))
    parts = texts.where("doc_id is not null").mapInArrow(_list_parts(size, percent), "part long, name long")
    pairs = parts.repartition("part").sortWithinPartitions("part", "name").mapInArrow(_follow_leaders, "lead long, name long").distinct()
    leaders = sets.select(F.col("set_a").alias("lead"), F.col("doc").alias("leader"))
    members = pairs.join(sets.select(F.col("set_a").alias("name"), "doc", "n"), "name").join(leaders, "lead")
    members = staged(members.select("leader", "doc", "n"), "members")
    blocks = members.groupBy("leader").agg(F.ceil(F.sum("n") / CELL_SHINGLES).cast("long").alias("cells"))
    placed = members.where("doc <> leader").join(blocks, "leader").withColumn("cell", F.pmod(F.xxhash64("doc"), "cells"))
    first = placed.select("leader", "cell", "cells").distinct().withColumn("doc", F.col("leader"))
    placed = placed.select("leader", "cell", "cells", "doc").unionByName(first)
    outlines = known.where("n > 0").select(F.col("doc_id").alias("doc"), "n", "outline")
    screened = placed.join(outlines, "doc").withColumn("block", F.xxhash64("leader", "cell")).repartition("block").sortWithinPartitions("block")
    cells = staged(screened.mapInArrow(_screen(percent), "leader long, cell long, cells long, doc long"), "cells")
    found = staged(_search_cells(cells.withColumn("asked", F.lit(None).cast("boolean")), texts, size, percent), "found")
    links = found.where("leader is null").select("a", "b")
    split = cells.where("cells > 1")
    if not split.isEmpty():
        # Whoever is apart from the leader of a large block may be near a member of another cell.
        apart = found.where("leader is not null").select("leader", F.col("a").alias("doc")).distinct()
        chunks = apart.join(outlines, "doc").groupBy("leader").agg(F.ceil(F.sum("n") / CELL_SHINGLES).cast("long").alias("chunks"))
        others = split.select("leader", "cell").distinct().join(apart, "leader").join(chunks, "leader")
        asked = others.select("leader", "cell", F.pmod(F.xxhash64("doc"), "chunks").alias("chunk"), "doc", F.lit(True).alias("asked"))
        more = split.join(chunks, "leader").select("leader", "cell", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "doc", F.lit(False).alias("asked"))
        both = asked.unionByName(more).groupBy("leader", "cell", "chunk", "doc").agg(F.max("asked").alias("asked"))
        both = both.join(outlines, "doc").withColumn("block", F.xxhash64("leader", "cell", "chunk")).repartition("block").sortWithinPartitions("block")
        both = staged(both.mapInArrow(_screen_asked(percent), "leader long, cell long, doc long, asked boolean"), "asked")
        links = links.unionByName(_search_cells(both, texts, size, percent).select("a", "b"))
    labels = components(links)
    same = sets.select("set_a", "set_b", F.col("doc").alias("_doc"))
    grouped = known.join(same, ["set_a", "set_b"], "left").join(labels, F.col("_doc") == F.col("node"), "left")
    own = F.when(F.col("n") > 0, F.coalesce("component", "_doc"))
    return grouped.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce(own, "doc_id").alias("component_id"))
