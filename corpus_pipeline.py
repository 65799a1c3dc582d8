"""From raw documents to token files, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the table that the next
one works on; the last returns where each document lies in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankflow.llm.decontaminate import benchmark_hits
from rankflow.llm.jobs import tokenizer_definition
from rankflow.llm.mixing import mixed_documents
from rankflow.llm.quality import fit_quality, good_documents
from rankflow.llm.scratch import staged
from rankflow.llm.similar import similar_groups
from rankflow.llm.token_files import read_tokens, write_tokens
from rankflow.session import fresh_dir
from rankflow.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, fit_quality(docs, load(spark, data_dir, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with nearly the same runs of five words, keep the one with the smallest id."""
    copies = similar_groups(docs, size=5, percent=80).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark's phrases."""
    leaks = benchmark_hits(docs, load(spark, data_dir, "benchmark")).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token ids in the order of its files, and list where each document lies in them."""
    path = fresh_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer_definition(), order=("_metadata.file_path", "_metadata.row_index"))
    return read_tokens(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. Every stage's result is written before the next begins."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
