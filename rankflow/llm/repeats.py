"""Removing byte strings that occur earlier in the corpus, keeping the first copy.

A string of `length` bytes is removed if it also starts earlier. Every such
string holds one anchor: the place whose next bytes have the smallest hash. It
depends on the string alone, so equal strings meet under equal anchor hashes.

An anchor's segment joins all strings that it stands for. Segments that equal
an earlier one are removed whole, by their hashes. Only anchors with different
segments (at the edges of repeated passages) need their bytes: these are cut
into strings of `length` bytes and sorted, so that equal ones are neighbours and
the first of them is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.minima import window_minima
from rankflow.llm.scratch import staged
from rankflow.llm.words import power_tables, flat_bytes, scramble, slices, whole_groups

#: Bytes hashed to choose an anchor.
ANCHOR_BYTES = 16
#: Strings hashed at a time when segments are compared.
_HASHED = 1 << 20
_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


class Anchors:
    """The anchors of texts, and the strings of `length` bytes that each stands for.

    row: index of the text; first, last: where the first and the last of an
    anchor's strings start in the text; key: hash at the anchor; segment: hash
    of all its strings together.
    """

    def __init__(self, column: pa.Array, length: int):
        self.data, self.offsets = flat_bytes(column)
        power, inverse = power_tables(len(self.data) + 1)
        upto = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * power[: len(self.data)], out=upto[1:])
        strings = max(len(self.data) - length + 1, 0)
        grams = strings + length - ANCHOR_BYTES if strings else 0
        hashes = scramble((upto[ANCHOR_BYTES : ANCHOR_BYTES + grams] - upto[:grams]) * inverse[:grams])
        row = np.repeat(np.arange(len(column)), np.diff(self.offsets))[:strings]
        inside = np.flatnonzero(np.arange(strings) + length <= self.offsets[1:][row])
        anchor, self.row, begin, end = window_minima(hashes, length - ANCHOR_BYTES + 1, inside, row[inside])
        self.key = hashes[anchor].astype(np.int64)
        whole = (upto[end + length] - upto[begin]) * inverse[begin]
        self.segment = scramble(whole + (anchor - begin).astype(np.uint64)).astype(np.int64)
        self.first, self.last = begin - self.offsets[self.row], end - self.offsets[self.row]


def _anchor_rows(length: int):
    def find(batches):
        for batch in slices(batches):
            a = Anchors(batch.column("text"), length)
            ids = batch.column("doc").take(pa.array(a.row))
            columns = [pa.array(a.key), pa.array(a.segment), ids, pa.array(a.first), pa.array((a.last - a.first).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "segment", "doc", "first", "more"])

    return find


def _equal_segments(batches):
    """Rows in the order of key, segment and place: removed segments, and the first of each if a key has several.

    Only the last such first row waits for the next batch, however many rows a key has.
    """
    fields = ["doc", "first", "more", "key"]
    waiting, before, joined = None, None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        key, segment = batch.column("key").to_numpy(), batch.column("segment").to_numpy()
        new = np.append(before != (key[0], segment[0]), (key[1:] != key[:-1]) | (segment[1:] != segment[:-1]))
        before = key[-1], segment[-1]
        known = batch.select(fields)
        again = known.filter(pa.array(~new))
        yield again.append_column("open", pa.array(np.zeros(again.num_rows, bool)))
        firsts = known.filter(pa.array(new))
        if not firsts.num_rows:
            continue
        if waiting is not None:
            firsts = pa.concat_batches([waiting, firsts])
        key = firsts.column("key").to_numpy()
        same = key[1:] == key[:-1]
        several = np.append(joined, same) | np.append(same, False)
        waiting, joined = firsts.slice(len(key) - 1), bool(several[-1])
        ready = firsts.slice(0, len(key) - 1).filter(pa.array(several[:-1]))
        yield ready.append_column("open", pa.array(np.ones(ready.num_rows, bool)))
    if joined:
        yield waiting.append_column("open", pa.array([True]))


def _cut_segments(length: int):
    """The bytes of open segments, one row each."""

    def cut(batches):
        for batch in slices(batches):
            data, offsets = flat_bytes(batch.column("text"))
            places = batch.column("places")
            count = np.diff(places.offsets.to_numpy())
            found = places.flatten()
            row = np.repeat(np.arange(batch.num_rows), count)
            first, more = (found.field(name).to_numpy(zero_copy_only=False) for name in ("first", "more"))
            start, size = offsets[:-1][row] + first, more + length
            upto = np.concatenate([[0], np.cumsum(size)])
            raw = data[np.repeat(start - upto[:-1], size) + np.arange(upto[-1])]
            buffers = [None, pa.py_buffer(upto.astype(np.int32)), pa.py_buffer(raw)]
            segments = pa.Array.from_buffers(pa.binary(), len(row), buffers)
            columns = [found.field("key"), batch.column("doc").take(pa.array(row)), pa.array(first), segments]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc", "first", "bytes"])

    return cut


def earlier_factors(data: np.ndarray, starts: np.ndarray, doc: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Which strings of `length` bytes, starting at `starts` in data, also start at a smaller place (doc, at).

    Strings are sorted, and equal ones by place: all but the first start earlier, too.
    """
    strings = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
    suffixes = np.ascontiguousarray(strings).view(f"S{length}").ravel()
    order = np.lexsort((at, doc))
    order = order[np.argsort(suffixes[order], kind="stable")]
    ordered = strings[order]
    same = np.zeros(len(order), bool)
    same[1:] = (ordered[1:] == ordered[:-1]).all(axis=1)
    out = np.empty(len(order), bool)
    out[order] = same
    return out


def _repeated(data: np.ndarray, offsets: np.ndarray, length: int, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where strings start whose hash occurs again, in the order of their hashes, and these hashes.

    Hashes are sorted in portions of about `at_once`, so that memory does not
    grow with them; equal ones are in the same portion.
    """
    inside = np.ones(len(data) - length + 1, bool)
    for back in range(1, length):
        inside[offsets[1:-1] - back] = False
    power, inverse = power_tables(_HASHED + length)
    portions = 1 + len(inside) // at_once
    for portion in range(portions):
        starts, hashes = [], []
        for at in range(0, len(inside), _HASHED):
            raw = data[at : at + _HASHED + length - 1]
            upto = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum(_VALUES[raw] * power[: len(raw)], out=upto[1:])
            own = upto[length:] - upto[:-length]
            own = scramble(own * inverse[: len(own)])
            wanted = inside[at : at + _HASHED]
            if portions > 1:
                wanted = wanted & (own % np.uint64(portions) == portion)
            wanted = np.flatnonzero(wanted)
            starts.append(wanted + at)
            hashes.append(own[wanted])
        start, found = np.concatenate(starts), np.concatenate(hashes)
        if len(found) < 2:
            continue
        order = np.argsort(found)
        found = found[order]
        same = found[1:] == found[:-1]
        twice = np.append(same, False) | np.append(False, same)
        yield start[order[twice]], found[twice]


def _compare_segments(length: int, at_once: int = 200_000):
    """Strings of segments that also start earlier. Only strings with a repeated hash are compared, `at_once` or so at a time."""

    def compare(batches):
        for batch in whole_groups(batches, "key"):
            segments = batch.column("bytes")
            offsets = np.frombuffer(segments.buffers()[1], np.int32)[segments.offset : segments.offset + len(segments) + 1].astype(np.int64)
            data = np.frombuffer(segments.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            offsets -= offsets[0]
            doc, first = batch.column("doc").to_numpy(), batch.column("first").to_numpy()
            found = []
            for start, hashes in _repeated(data, offsets, length, 16 * at_once):
                edges, at = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1], append=~hashes[-1:])), 0
                while at < len(edges) - 1:
                    to = max(int(np.searchsorted(edges, edges[at] + at_once, "right")) - 1, at + 1)
                    part = start[edges[at] : edges[to]]
                    row = np.searchsorted(offsets, part, "right") - 1
                    found.append(part[earlier_factors(data, part, doc[row], first[row] + part - offsets[row], length)])
                    at = to
            hit = np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
            row = np.searchsorted(offsets, hit, "right") - 1
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(hit) != 1) | (np.diff(row) != 0)
            begin, end = hit[new], hit[np.append(new[1:], True)[: len(new)]]
            owner = row[new]
            columns = [doc[owner], first[owner] + begin - offsets[owner], (end - begin).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "first", "more"])

    return compare


def _cut_out(length: int):
    """Merge a document's removed strings and describe what is left."""

    def cut(batches):
        for batch in slices(batches):
            out = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                raw, spans = (text or "").encode(), []
                for place in sorted((p["first"], p["first"] + p["more"] + length) for p in places or []):
                    if spans and place[0] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], place[1])
                    else:
                        spans.append(list(place))
                edges = [0, *(x for span in spans for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(raw), kept, [a for a, _ in spans], [b for _, b in spans]))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "kept", "cut_start", "cut_end"])

    return cut


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut out every byte that lies in a string of `length` bytes which also starts earlier.

    docs: doc_id and text; other columns are left aside. Earlier is a smaller
    doc_id (null last) or an earlier place in the same text; strings do not
    cross documents and are judged on the input, not on what is left. doc_id
    should be unique: what is found in one row is cut from all rows with its
    id.

    Returns one row per document: doc_id, n_bytes, kept (the remaining bytes;
    cuts may part a character), cut_start and cut_end (the maximal removed
    runs, in bytes). Null texts count as empty. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("doc", F.coalesce("doc_id", F.lit(2**63 - 1)))
    found = texts.mapInArrow(_anchor_rows(length), "key long, segment long, doc long, first long, more int")
    sorted_rows = found.repartition("key").sortWithinPartitions("key", "segment", "doc", "first")
    segments = staged(sorted_rows.mapInArrow(_equal_segments, "doc long, first long, more int, key long, open boolean"), "segments")
    unsure = segments.where("open").groupBy("doc").agg(F.collect_list(F.struct("first", "more", "key")).alias("places"))
    pieces = unsure.join(texts.select("doc", "text"), "doc").mapInArrow(_cut_segments(length), "key long, doc long, first long, bytes binary")
    edges = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(_compare_segments(length), "doc long, first long, more int")
    removed = segments.where("not open").select("doc", "first", "more").unionByName(edges)
    by_doc = removed.groupBy("doc").agg(F.collect_list(F.struct("first", "more")).alias("places"))
    schema = "doc_id long, n_bytes long, kept binary, cut_start array<long>, cut_end array<long>"
    return texts.join(by_doc, "doc", "left").mapInArrow(_cut_out(length), schema)
