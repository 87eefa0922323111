"""Text queries over the ``corpus_lines`` table (doc, line_no, line).

Each function takes a session and the folder holding the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.operators import index, phrases, words
from batchwise.session import fresh_path
from batchwise.sources.filesystem import materialize
from batchwise.sources.tables import read_table


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines").select("doc", "line_no", "line")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, line_no, pos, word): one row per token."""
    return words.tokenize(corpus(spark, tables_dir)).select(
        "doc", F.col("line_no").cast("int").alias("line_no"), F.col("pos").cast("int").alias("pos"), "word")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n) over the whole corpus."""
    return words.word_count(corpus(spark, tables_dir))


def salted_partial_counts(spark: SparkSession, tables_dir: str, buckets: int = 3) -> DataFrame:
    """(word, salt, n) with salt = token position modulo ``buckets``."""
    return words.salted_partial_counts(corpus(spark, tables_dir), buckets)


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, doc, n) per document."""
    return index.term_frequency(corpus(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, postings) with postings sorted by doc."""
    return index.inverted_index(term_frequency(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, docs, n)."""
    return index.document_frequency(term_frequency(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(rank, word, n) for the ``k`` most frequent words."""
    return words.top_words(word_count(spark, tables_dir), k)


def search_documents(spark: SparkSession, tables_dir: str,
                     query: Sequence[str] = ("lumo", "vo")) -> DataFrame:
    """(doc, hits) for documents holding every token of ``query``."""
    return index.search_documents(corpus(spark, tables_dir), query)


def approx_distinct_words_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, words): estimated vocabulary size per document."""
    return index.approx_distinct_words_per_doc(corpus(spark, tables_dir))


def similar_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word_a, word_b, n_a, n_b): words that differ by one inserted, removed or replaced character."""
    counts, _ = materialize(word_count(spark, tables_dir), "word-counts")
    return words.similar_words(counts)


def phrase_search(spark: SparkSession, tables_dir: str, phrase: Sequence[str] = ("lumo", "elsora"), index_out: str | None = None) -> DataFrame:
    """(doc, line_no, pos) wherever the words of ``phrase`` follow one another.

    Stores the word positions of the corpus at ``index_out`` and answers from there; ``phrases.find_phrase`` answers
    further phrases from the same index.
    """
    stored = index_out or fresh_path(spark, "word-positions")
    phrases.store_positions(phrases.word_positions(corpus(spark, tables_dir)), stored)
    return phrases.find_phrase(spark.read.parquet(stored), list(phrase))


# DuckDB statements stating what the text queries return, over the table ``corpus_lines``.
# Tokens follow Java's split(" "): an empty line is one empty token, trailing spaces none.
CORPUS_TOKENS_SQL = """
cut AS (
  SELECT doc, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM corpus_lines),
tokens AS (
  SELECT doc, line_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos FROM cut)
"""

TOKENIZE_SQL = f"""WITH {CORPUS_TOKENS_SQL}
SELECT doc, CAST(line_no AS INTEGER) AS line_no, CAST(pos AS INTEGER) AS pos, word FROM tokens"""

WORD_COUNT_SQL = f"""WITH {CORPUS_TOKENS_SQL}
SELECT word, count(*) AS n FROM tokens GROUP BY word"""

SALTED_PARTIAL_COUNTS_SQL = f"""WITH {CORPUS_TOKENS_SQL}
SELECT word, CAST(pos % 3 AS INTEGER) AS salt, count(*) AS n FROM tokens GROUP BY 1, 2"""

TERM_FREQUENCY_SQL = f"""WITH {CORPUS_TOKENS_SQL}
SELECT word, doc, count(*) AS n FROM tokens GROUP BY word, doc"""

INVERTED_INDEX_SQL = f"""WITH {CORPUS_TOKENS_SQL},
tf AS (SELECT word, doc, count(*) AS n FROM tokens GROUP BY word, doc)
SELECT word, list({{'doc': doc, 'n': n}} ORDER BY doc) AS postings FROM tf GROUP BY word"""

DOCUMENT_FREQUENCY_SQL = f"""WITH {CORPUS_TOKENS_SQL}
SELECT word, count(DISTINCT doc) AS docs, count(*) AS n FROM tokens GROUP BY word"""

TOP_WORDS_SQL = f"""WITH {CORPUS_TOKENS_SQL},
wc AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM wc ORDER BY n DESC, word LIMIT 10"""

SEARCH_DOCUMENTS_SQL = f"""WITH {CORPUS_TOKENS_SQL},
hits AS (SELECT doc, word, count(*) AS n FROM tokens WHERE word IN ('lumo', 'vo') GROUP BY doc, word)
SELECT doc, CAST(sum(n) AS BIGINT) AS hits FROM hits GROUP BY doc HAVING count(*) = 2"""


def word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How telling each word is for each document that holds it."""
    return index.word_weights(corpus(spark, tables_dir))


WORD_WEIGHTS_SQL = f"""
WITH counts AS ({TERM_FREQUENCY_SQL}),
held AS (SELECT word, count(*) AS docs FROM counts GROUP BY word)
SELECT word, doc, n, n * ln((SELECT count(*) FROM (SELECT DISTINCT doc FROM corpus_lines)) / docs) AS weight
FROM counts JOIN held USING (word)"""

PHRASE_SEARCH_SQL = f"""WITH tokens AS ({TOKENIZE_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY line_no, pos) AS at FROM tokens)
SELECT x.doc, x.line_no, x.pos FROM numbered x JOIN numbered y ON x.doc = y.doc AND y.at = x.at + 1
WHERE x.word = 'lumo' AND y.word = 'elsora'"""

SIMILAR_WORDS_SQL = f"""WITH {CORPUS_TOKENS_SQL},
counts AS (SELECT word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY word),
rest AS (SELECT word, n, unnest(range(1, length(word) + 1)) AS i FROM counts),
shorter AS (SELECT word, n, i, substr(word, 1, i - 1) || substr(word, i + 1) AS rest FROM rest)
SELECT a.word AS word_a, b.word AS word_b, a.n AS n_a, b.n AS n_b
FROM shorter a JOIN shorter b ON a.rest = b.rest AND a.i = b.i AND a.word < b.word
UNION
SELECT least(a.word, b.word), greatest(a.word, b.word), if(a.word < b.word, a.n, b.n), if(a.word < b.word, b.n, a.n)
FROM counts a JOIN shorter b ON a.word = b.rest"""
