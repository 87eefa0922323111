"""The operators of this package applied to the tables of a folder, one function per question."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.llm import (alignment, bpe, class_model, exact, jaccard, language, lexical, packing, quality,
                           sharding, token_counts, vectors)
from batchwise.sources.tables import read_table


def _draw(parts: int):
    """The part of a document when ids are split evenly and repeatably into ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % parts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    (doc_id, held_out, lang_pred, score, reliable); held_out documents took no part in learning.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = _draw(4) == 2
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_column(model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that describe every document, and whether the base test and the learned rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.judge_quality(docs, quality.learn_rules(docs, read_table(spark, tables_dir, "labels")))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check sums of every document's token ids and of the bytes that they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = bpe.encode_texts(read_table(spark, tables_dir, "documents"), path)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 8192 bytes."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equal numbers of documents, copies side by side."""
    return sharding.balanced_shards(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of nearly equal texts that every document belongs to."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with the same label and almost the same direction."""
    return vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a class-based model of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _draw(5) == 1
    scored = class_model.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary fit together in every document."""
    return alignment.align_corpus(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  tokenizer_file("piece_bpe_32k.model"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    return lexical.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stands for every text, upper and lower case aside, and the number of its copies."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"))
