"""Finding words in a row, with a stored index of word positions.

Every word of a document has a number that runs on over the ends of lines, so a phrase is a set of words with
numbers in a row. The index lies sorted by word: a search reads only the parts that hold its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.functions.text import space_tokens
from batchwise.operators.running import with_total_before

LINES_PER_BLOCK = 4096


def word_positions(lines: DataFrame) -> DataFrame:
    """(word, doc, at, line_no, pos) for every word of ``lines`` (doc, line_no, line).

    at numbers a document's tokens over all its lines, pos those of one line. Empty tokens have numbers too, which
    keeps their neighbours apart, but aren't in the index. Rows without a document, number or text are left out.
    """
    named = lines.where("doc IS NOT NULL AND line_no IS NOT NULL AND line IS NOT NULL")
    counted = named.select("doc", "line_no", "line", F.size(space_tokens("line")).cast("bigint").alias("tokens"))
    block = F.floor(F.col("line_no") / F.lit(LINES_PER_BLOCK))
    placed = with_total_before(counted, ["doc"], "line_no", block, "tokens", "first")
    words = placed.select("doc", "line_no", "first", F.posexplode(space_tokens("line")).alias("pos", "word"))
    return words.where("word <> ''").select("word", "doc", (F.col("first") + F.col("pos")).alias("at"), "line_no", "pos")


def store_positions(positions: DataFrame, path: str) -> None:
    """Write the index sorted by word; a word that fills a large part of it is spread over several files."""
    positions.repartitionByRange("word", "doc", "at").sortWithinPartitions("word", "doc", "at").write.parquet(path)


def find_phrase(positions: DataFrame, phrase: list[str]) -> DataFrame:
    """(doc, line_no, pos) of the first word wherever the words of ``phrase`` follow one another, overlaps included."""
    if not phrase or not all(phrase):
        raise ValueError("a phrase needs at least one word, and none of them empty")
    places = F.filter(F.sequence(F.lit(0), F.lit(len(phrase) - 1)), lambda i: F.get(F.array(*map(F.lit, phrase)), i) == F.col("word"))
    hits = (positions.where(F.col("word").isin(phrase)).withColumn("place", F.explode(places))
            .withColumn("start", F.col("at") - F.col("place")))
    first = F.max(F.when(F.col("place") == 0, F.struct("line_no", "pos"))).alias("first")
    return (hits.groupBy("doc", "start").agg(F.count(F.lit(1)).alias("found"), first)
            .where(F.col("found") == len(phrase)).select("doc", "first.line_no", "first.pos"))
