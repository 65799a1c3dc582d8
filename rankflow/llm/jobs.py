"""Jobs over a folder of Parquet tables, each taking (spark, data_dir).

They apply the operators of this package to whole tables and reduce what these
return (texts, spans, files) to one comparable row for each document.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import chat, copies, decontaminate, licenses, mixing, passages, quality, repeats, similar, token_files
from rankflow.llm.collocations import collocations
from rankflow.llm.url_filter import Rule, judge_urls
from rankflow.llm.whitening import whiten
from rankflow.session import fresh_dir
from rankflow.tables import load

#: What is known of some sites and sections; the longest fitting rule decides.
URL_RULES = [
    Rule("org", "/", allow=True),
    Rule("example.org", "/es/", allow=False),
    Rule("example.org", "/en/1", allow=False),
    Rule("com", "/fr/", allow=True),
    Rule("com", "/de/", allow=False),
]


def _digest_chats(batches):
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = chat.read_turns(row["formatted"])
            told = chat.read_loss(row["formatted"], row["loss_start"], row["loss_end"])
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append(
                {
                    "conv_id": row["conv_id"],
                    "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                    "loss_chars": len(told),
                    "loss_sha256": hashlib.sha256(told.encode()).hexdigest(),
                    "formatted_chars": len(row["formatted"]),
                }
            )
        yield pa.RecordBatch.from_pylist(rows)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the formatted texts back, and digest what they say.

    Per conversation: its number of turns, a digest of their roles and texts,
    the length and digest of the text under the loss mask, and the formatted
    length in characters.
    """
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return chat.format_conversations(turns).mapInArrow(_digest_chats, schema)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of documents that equal it but for white space, and which one stays."""
    return copies.duplicate_groups(load(spark, data_dir, "documents"))


def held_out() -> F.Column:
    """A third of the documents, by their ids, that no model is fitted to."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model fitted to labelled documents that are not held out."""
    docs = load(spark, data_dir, "documents")
    model = quality.fit_quality(docs, load(spark, data_dir, "labels").where(~held_out()))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by their weights."""
    return mixing.mix_sources(load(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence phrases and notices in every document."""
    return licenses.scan_licenses(load(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark phrases, and of which items."""
    found = decontaminate.benchmark_hits(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's JSON text, from a folder that defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and list where each document lies in them."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(load(spark, data_dir, "documents"), path, tokenizer_definition())
    return token_files.read_tokens(spark, path)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its number of four-word runs and its group of documents with nearly the same ones."""
    return similar.similar_groups(load(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its bytes lie in strings of 100 bytes that occur earlier, and a digest of the rest."""
    found = repeats.remove_repeats(load(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("cut_start").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that nearly repeat in an earlier document, and where."""
    return passages.repeated_passages(load(spark, data_dir, "documents"))


def bound_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word pairs and triples of each language that stand together more often than apart."""
    return collocations(load(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rules or by the template of its path."""
    return judge_urls(load(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main components of each embedding, one row for each."""
    found = whiten(load(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )
