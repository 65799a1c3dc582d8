"""Token files: the same ids as the tokenizer gives for whole texts, in the order asked for."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from rankflow.llm.jobs import tokenizer_definition
from rankflow.llm.token_files import WordTokenizer, read_tokens, write_tokens


def small_tokenizer(*words):
    """Whole words as ids from 1; case counts, and other words are 0."""
    made = Tokenizer(models.WordLevel({"?": 0} | {word: i + 1 for i, word in enumerate(words)}, unk_token="?"))
    made.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return made.to_str()


def ids_of(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def test_case_counts_where_the_tokenizer_heeds_it():
    tokenizer = WordTokenizer(small_tokenizer("x", "The", "the", "cat", "marmalade"))
    assert ids_of(tokenizer, ["The the cat", None, "", "THE cat The"]) == [[2, 3, 4], [], [], [0, 4, 2]]


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_word_by_word_ids_equal_those_of_whole_texts(limit):
    """Also for words that contain the dividing word, and after known words are forgotten."""
    tokenizer = WordTokenizer(tokenizer_definition(), limit)
    assert tokenizer.by_word and not tokenizer.exact
    texts = ["marmalade Marmalade, marmalades", "İstanbul ÉTÉ été can't stop", "\0 a\x1fb <|endoftext|>x", None, " \n"]
    texts += [" ".join(f"word{i % n}x{i}" for i in range(n)) + " marmalade!" for n in (1, 63, 64, 65, 300)]
    plain = [tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert ids_of(tokenizer, texts) == plain
    assert ids_of(tokenizer, texts[::-1]) == plain[::-1]


def test_documents_lie_in_the_order_asked_for(spark, scratch):
    rows = [(i, f"word{i} " * (i % 7), (i * 37) % 100, "extra") for i in range(100)] + [(5, None, 1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, finish int, _order0 string").repartition(4)
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    for order, key in ((("doc_id",), lambda r: (r[0], r[1] or "")), (("finish",), lambda r: r[2])):
        path = f"{scratch}/{order[0]}"
        write_tokens(docs, path, tokenizer_definition(), order=order)
        expected, start = [], 0
        for doc_id, text, *_ in sorted(rows, key=key):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        assert [tuple(r) for r in read_tokens(spark, path).orderBy("start").collect()] == expected


def test_no_documents_give_no_rows(spark, scratch):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", tokenizer_definition())
    assert read_tokens(spark, f"{scratch}/none").count() == 0
