"""Inverted index over a corpus of (doc, line) rows.

``term_frequency`` (word, doc, n) is the flat, scalable form of the index. ``inverted_index``
folds it into one row per word with its postings sorted by doc; a very common word gets one
posting per document it occurs in, without a cap.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.functions.text import split_last
from batchwise.operators.words import tokenize
from batchwise.sources.filesystem import materialize


def term_frequency(lines: DataFrame, doc_col: str = "doc", line_col: str = "line") -> DataFrame:
    """(word, doc, n): occurrences of each word in each document."""
    tokens = tokenize(lines.withColumnRenamed(doc_col, "doc") if doc_col != "doc" else lines,
                      line_col, keep=("doc",), pos_col=None)
    return tokens.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("n"))


def spread(lines: DataFrame, task_lines: int = 100_000) -> DataFrame:
    """``lines`` (doc, line) dealt to tasks of about ``task_lines`` lines. A task that counts the words of its lines
    holds one count per word and document, and compressed files may bring it many millions of lines."""
    return lines.select("doc", "line").repartition(8 + lines.count() // task_lines, "doc", "line")


def inverted_index(term_counts: DataFrame) -> DataFrame:
    """(word, postings): postings is an array of (doc, n) sorted by doc in byte order."""
    return (term_counts.groupBy("word")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("doc"), F.col("n").cast("bigint").alias("n"))))
                 .alias("postings")))


def postings_line(arrow: str = "->"):
    """Text form of an index row: word, a tab, then ``doc<arrow>n`` and a tab per posting."""
    return F.concat(F.col("word"), F.lit("\t"),
                    F.array_join(F.transform("postings", lambda p: F.concat(
                        p["doc"], F.lit(arrow), p["n"].cast("string"), F.lit("\t"))), ""))


def term_key(separator: str = "/"):
    """Key joining word and doc for storage; ``/`` cannot occur in a file base name."""
    return F.concat(F.col("word"), F.lit(separator), F.col("doc"))


def load_postings(stored: DataFrame, key_col: str = "key", n_col: str = "n",
                  separator: str = "-") -> DataFrame:
    """Split stored ``word<sep>doc`` keys at the last separator back into (word, doc, n)."""
    word, doc = split_last(key_col, separator)
    return stored.select(word.alias("word"), doc.alias("doc"), F.col(n_col).cast("bigint").alias("n"))


def document_frequency(term_counts: DataFrame) -> DataFrame:
    """(word, docs, n): documents holding each word and its total occurrences."""
    return (term_counts.groupBy("word")
            .agg(F.count(F.lit(1)).alias("docs"), F.sum("n").cast("bigint").alias("n")))


def word_weights(lines: DataFrame) -> DataFrame:
    """(word, doc, n, weight): weight = n x ln(documents / documents that hold the word), so a word found
    everywhere weighs nothing."""
    counts, _ = materialize(term_frequency(lines), "term-counts")
    total = lines.select("doc").distinct().count()
    weight = F.col("n") * F.log(F.lit(float(total)) / F.col("docs"))
    return (counts.join(document_frequency(counts).select("word", "docs"), "word")
            .select("word", "doc", "n", weight.alias("weight")))


def search_documents(lines: DataFrame, query: Iterable[str]) -> DataFrame:
    """(doc, hits): documents holding every query token; hits sums the tokens' counts.

    The token filter runs before the shuffle, so only matching tokens are aggregated.
    """
    terms = sorted(set(query))
    if not terms:
        raise ValueError("query must hold at least one token")
    tokens = tokenize(lines, keep=("doc",), pos_col=None).where(F.col("word").isin(terms))
    per_term = tokens.groupBy("doc", "word").agg(F.count(F.lit(1)).alias("n"))
    return (per_term.groupBy("doc")
            .agg(F.count(F.lit(1)).alias("terms"), F.sum("n").cast("bigint").alias("hits"))
            .where(F.col("terms") == len(terms)).select("doc", "hits"))


def approx_distinct_words_per_doc(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """(doc, words): HyperLogLog++ estimate of each document's vocabulary size."""
    tokens = tokenize(lines, keep=("doc",), pos_col=None)
    return (tokens.groupBy("doc")
            .agg(F.approx_count_distinct("word", relative_error).cast("double").alias("words")))
