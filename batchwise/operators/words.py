"""Token counting: plain, merged from partial counts, and salted against hot words.

A corpus is a DataFrame with a ``line`` column (and usually ``doc`` and ``line_no``). Counting
is one hash aggregate: Spark adds the map-side partial aggregate itself, so a word that makes up
a tenth of the corpus shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.functions.text import space_tokens
from batchwise.operators.friends import shared_friend_pairs
from batchwise.operators.ranking import top_k


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("doc", "line_no"),
             word_col: str = "word", pos_col: str | None = "pos") -> DataFrame:
    """One row per token of each line, with its 0-based position when ``pos_col`` is set.
    Columns of ``keep`` present in ``lines`` are carried along."""
    carried = [c for c in keep if c in lines.columns]
    tokens = space_tokens(line_col)
    if pos_col:
        return lines.select(*carried, F.posexplode(tokens).alias(pos_col, word_col))
    return lines.select(*carried, F.explode(tokens).alias(word_col))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(word, n): how often each token occurs."""
    return (tokenize(lines, line_col, keep=(), pos_col=None)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def sum_counts(counts: DataFrame, key: str = "word", value: str = "n") -> DataFrame:
    """Merge partial (key, n) count rows into one total per key."""
    return counts.groupBy(key).agg(F.sum(value).cast("bigint").alias(value))


def salted_partial_counts(lines: DataFrame, buckets: int = 3, line_col: str = "line") -> DataFrame:
    """(word, salt, n): counts split over ``buckets`` salt values.

    The salt is the token's position in its line modulo ``buckets``: deterministic, so task
    retries and repartitioning give the same buckets, and a hot word spreads over all of them.
    """
    if buckets <= 0:
        raise ValueError("buckets must be positive")
    tokens = tokenize(lines, line_col, keep=())
    return (tokens.select("word", F.pmod("pos", F.lit(buckets)).cast("int").alias("salt"))
            .groupBy("word", "salt").agg(F.count(F.lit(1)).alias("n")))


def merge_salted_counts(salted: DataFrame) -> DataFrame:
    """Drop the salt and add up the buckets: (word, n)."""
    return sum_counts(salted.select("word", "n"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """(rank, word, n): the ``k`` most frequent words, ties by word in byte order."""
    order: list[Column] = [F.col("n").desc(), F.col("word").asc()]
    return top_k(counts, order, k).select("rank", "word", "n")


def similar_words(counts: DataFrame) -> DataFrame:
    """(word_a, word_b, n_a, n_b), word_a < word_b: all words of ``counts`` (word, n) that one edit turns into each other.

    An edit inserts, removes or replaces one character. Each word is indexed by what is left of it without its i-th
    character, for every i. Words that agree in this and in i differ there alone; a word that equals what is left of another
    one lacks just that character. So only words that belong together ever meet. Left-over words are kept as two
    hashes, and of any two words that meet the edit is checked in full.
    """
    rest = F.concat(F.expr("substr(word, 1, i - 1)"), F.expr("substr(word, i + 1)"))
    words = counts.where("word <> ''").select("word")
    shorter = words.select("word", F.explode(F.sequence(F.lit(1), F.char_length("word"))).alias("i"))
    shorter = shorter.select("word", "i", _mark(rest).alias("rest"))
    replaced = shared_friend_pairs(shorter.select(F.col("word").alias("person"), F.struct("rest", "i").alias("friend"))).select("a", "b")
    whole = words.select(F.col("word").alias("a"), _mark(F.col("word")).alias("rest"))
    grown = whole.join(shorter, "rest").select(F.least("a", "word").alias("a"), F.greatest("a", "word").alias("b"))
    pairs = replaced.unionByName(grown).distinct().where(F.levenshtein("a", "b", 1) == 1)
    one, two = (counts.select(F.col("word").alias(f"word_{c}"), F.col("n").alias(f"n_{c}")) for c in "ab")
    return (pairs.withColumnsRenamed({"a": "word_a", "b": "word_b"}).join(one, "word_a").join(two, "word_b")
            .select("word_a", "word_b", "n_a", "n_b"))


def _mark(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("x"), F.hash(text).alias("y"))
