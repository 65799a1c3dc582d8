"""Collocations against plain counting, on made-up texts with odd rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankflow.llm import collocations as words
from rankflow.llm.collocations import collocations


def counted(rows, longest, least, within, top):
    """All phrases, counted one by one."""
    seen, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            for size in range(1, longest + 1):
                seen.update((lang, tuple(found[i : i + size])) for i in range(len(found) - size + 1))
    out = {}
    for (lang, phrase), a in seen.items():
        if len(phrase) < 2 or a < least:
            continue
        longer = [
            n
            for (other, long), n in seen.items()
            if other == lang and n >= least and len(long) > len(phrase)
            and any(long[i : i + len(phrase)] == phrase for i in range(len(long)))
        ]
        if any(100 * n >= within * a for n in longer):
            continue
        cuts = [(seen[lang, phrase[:k]], seen[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


@pytest.fixture(scope="module")
def rows():
    """Made up: few words, so that phrases repeat; copies, null and empty texts, odd separators."""
    rng = random.Random(3)
    seps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " \x0b"]
    names = ["New", "york", "CITY", "a", "b", "é", "É", "\x00x", "\x1f", "ß", "z" * 300]
    out = [(None, None), ("en", None), ("en", ""), ("de", " ., \n"), ("", "a b a b"), ("en", "new " * 3000)]
    for _ in range(60):
        text = "".join(rng.choice(names) + rng.choice(seps) for _ in range(rng.randint(1, 60)))
        out += [(rng.choice(["en", "en", "de", None]), text)] * rng.choice([1, 1, 4])
    return out


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 3, 25), (2, 1, 7)])
def test_equals_plain_counting(spark, rows, longest, least, top):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    docs = docs.withColumn("n", F.lit("own")).withColumn("size", F.lit(1)).withColumn("phrase", F.lit(None))
    found = collocations(docs, top, longest, least).collect()
    assert {tuple(r) for r in found} == counted(rows, longest, least, 50, top)


def test_each_occurrence_counts_once_across_chunks(spark):
    """One long text without marks, so that phrases lie across the ends of chunks."""
    rng = random.Random(4)
    rows = [("en", " ".join(rng.choice("abcdefgh") for _ in range(20000)))]
    found = words.phrase_counts(spark.createDataFrame(rows, "lang string, text string"), 3, 1)
    text = rows[0][1].split()
    want = Counter(" ".join(text[i : i + k]) for k in (1, 2, 3) for i in range(len(text) - k + 1))
    assert {r.phrase: r.n for r in found.collect() if r["size"]} == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).collect() == []
