"""The way from documents to token files."""

from collections import Counter

import corpus_pipeline
from rankflow.llm.mixing import mixed_documents
from rankflow.llm.scratch import staged


def test_token_files_keep_the_order_of_the_mix(spark):
    rows = [(i, f"word{i} " * (i % 9), "abc"[i % 7 % 3], None) for i in range(200)] + [(900, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, finish string").repartition(5)
    mixed = staged(corpus_pipeline.mix(spark, docs, ""), "mix")
    assert mixed.columns == docs.columns
    found = corpus_pipeline.write_token_files(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in mixed_documents(docs).collect()]
    assert max(Counter(r.doc_id for r in found).values()) > 1
