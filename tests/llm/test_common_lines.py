"""Repeated strings where one line stands in very many documents."""

import random

import numpy as np
import pyarrow as pa

from rankflow.llm.repeats import _compare_segments, _equal_segments, remove_repeats

LINE = b"This made-up notice stands between other words in each of the documents, and so its edges differ from one text to the next one."


def removed(texts, length):
    """Bytes of each text in a string that starts earlier, by a look at every string."""
    seen, out = set(), []
    for raw in texts:
        hit = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            if raw[at : at + length] in seen:
                hit[at : at + length] = True
            seen.add(raw[at : at + length])
        out.append(bytes(b for b, cut in zip(raw, hit, strict=True) if not cut))
    return out


def test_a_line_of_most_documents(spark):
    rng = random.Random(2)

    def some(n):
        return bytes(rng.choice(b"abc ") for _ in range(n))

    texts = [some(rng.randint(0, 90)) + LINE + some(rng.randint(0, 90)) for _ in range(400)]
    texts += texts[:30] + [LINE * 3, LINE[:99], b"", some(3000) * 2]
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == removed(texts, 100)


def test_portions_and_batches_change_nothing():
    rng = random.Random(4)
    segments = [bytes(rng.choice(b"ab") for _ in range(rng.randint(8, 30))) for _ in range(300)]
    rows = pa.record_batch({"key": sorted(rng.randrange(20) for _ in segments), "doc": range(300), "first": [0] * 300, "bytes": pa.array(segments, pa.binary())})

    def compared(at_once):
        return {tuple(r.values()) for b in _compare_segments(8, at_once)([rows]) for r in b.to_pylist()}

    assert compared(1) == compared(7) == compared(200_000) != set()

    order = sorted((rng.randrange(30), rng.randrange(3), doc) for doc in range(120))
    key, segment, doc = (list(x) for x in zip(*order, strict=True))
    rows = pa.record_batch({"key": key, "segment": segment, "doc": doc, "first": [0] * 120, "more": [1] * 120})
    kinds = {k: {s for key, s, _ in order if key == k} for k in key}
    firsts = {(k, s): min(d for a, b, d in order if (a, b) == (k, s)) for k, s, _ in order}
    want = sorted((d, k, firsts[k, s] == d) for k, s, d in order if firsts[k, s] != d or len(kinds[k]) > 1)
    for size in (1, 2, 7, 120):
        parts = [rows.slice(at, size) for at in range(0, 120, size)]
        found = [r for b in _equal_segments(parts) for r in b.to_pylist()]
        assert sorted((r["doc"], r["key"], r["open"]) for r in found) == want
