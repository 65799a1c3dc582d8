"""A benchmark searched in parts gives the hits of one search."""

import random

from rankflow.llm.decontaminate import benchmark_hits


def test_parts_change_nothing(spark):
    rng = random.Random(5)

    def some(n):
        return [rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(n)]

    items = [some(rng.choice([1, 3, 4, 8, 30])) for _ in range(40)]
    texts = [" - ".join(some(20) + rng.choice(items) + rng.choice(items)[:6] + some(5)) for _ in range(60)]
    docs = [(i, text) for i, text in enumerate(texts)] + [(3, texts[3]), (3, texts[3]), (3, "a"), (None, texts[4]), (70, None), (71, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = [(str(i % 35), " ".join(item)) for i, item in enumerate(items)] + [(None, "a b c d"), ("none", None)]
    bench = spark.createDataFrame(bench, "item_id string, text string")

    def hits(**options):
        rows = benchmark_hits(docs, bench, size=4, **options).collect()
        return sorted((str(r.doc_id), r.n_words, r.n_hit, sorted(r["items"]), r.cut_start, r.cut_end) for r in rows)

    whole = hits()
    assert len(whole) == docs.count() and any(len(r[4]) > 1 for r in whole)
    assert hits(at_once=300) == whole
