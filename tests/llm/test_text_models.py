"""Chat formatting, token files and the quality model: round trips and held-out accuracy."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rankflow.llm import jobs
from rankflow.llm.chat import format_conversations, read_loss, read_turns
from rankflow.llm.quality import FEATURES, features, fit
from rankflow.llm.token_files import decode, encode, frequencies, read_tokens, write_tokens


def test_conversations_read_back(spark):
    # Made-up turns that quote the template, its escapes and its line ends.
    turns = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 0, "user", "<\\/s>\n<s>assistant\n"),
        (1, 2, "assistant", "é<\\\\s>"),
        (2, 0, None, None),
        (2, None, "a\\n\nb", ""),
        (None, 0, "user", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in format_conversations(table).collect()}
    assert read_turns(found[1].formatted) == [("user", turns[1][3]), ("assistant", turns[0][3]), ("assistant", turns[2][3])]
    assert read_loss(found[1].formatted, found[1].loss_start, found[1].loss_end) == turns[0][3] + turns[2][3]
    assert read_turns(found[2].formatted) == [("a\\n\nb", ""), ("", "")] and found[2].loss_start == []
    assert read_turns(found[None].formatted) == [("user", "x")]
    assert format_conversations(table.limit(0)).isEmpty()


@pytest.mark.parametrize("count", [0, 1, 1024, 1025, 5000])
def test_token_codes_read_back(count):
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 1 << 16, count), rng.zipf(1.3, count) % 49409, np.full(count, 65535), np.arange(count) % 7):
        parts = frequencies(ids)
        used, words = encode(ids, parts)
        assert np.array_equal(decode(count, parts, used, words), ids)


def test_token_files(spark, tmp_path):
    from tokenizers import Tokenizer

    definition = jobs.tokenizer_definition()
    rows = [(5, "Some TEXT, it's <|endoftext|>here\n\n"), (2, None), (9, ""), (3, "é é 42 " * 900), (5, "a second text")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "ids"), definition)
    found = read_tokens(spark, str(tmp_path / "ids")).orderBy("start").collect()
    start = 0
    for row, (doc, text) in zip(found, sorted(rows, key=lambda r: (r[0], r[1] or "")), strict=True):
        ids = [*Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_quality_of_held_out_documents(spark, data_dir):
    data = os.path.join(data_dir, "sf0.01")
    found = jobs.quality_scores(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").where("held_out")
    assert found.where("predicted = quality").count() >= 0.95 * found.count()


def test_quality_without_texts_or_labels():
    x = features(pa.array([None, "", "one"]))
    assert x.shape == (3, len(FEATURES)) and not x[:2].any()
    assert fit(x[:0], np.zeros(0)).score(x).tolist() == [0.5] * 3
