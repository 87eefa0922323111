"""Ranking documents for queries by the words they share, without an index of the documents.

All terms of the queries form one Aho-Corasick automaton that runs over the plain text of every document.
Each term carries a boundary at both ends, so it is found only as a whole word. The automaton tells how often
each term occurs; tables from terms to queries then turn these counts into scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwise.llm.texts import lists, map_texts
from batchwise.sources.filesystem import materialize

#: Every byte to itself, but A-Z to lower case, and ASCII other than letters and digits to a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def find_whole(terms: list[bytes]) -> ahocorasick.Automaton:
    """An automaton that finds the ``terms`` between spaces and gives their positions in the list.

    It reads one character per byte, as Latin-1 gives them.
    """
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


@dataclass
class Block:
    """Some of the items: their distinct terms and, for each term in turn, which items hold it how often."""

    ids: list
    terms: list[bytes]
    starts: np.ndarray  # where each term's entries begin; one more at the end
    items: np.ndarray
    times: np.ndarray


def _blocks(items: DataFrame, block_terms: int) -> Iterator[Block]:
    terms: dict[bytes, int] = {}
    ids, entries = [], []

    def block() -> Block:
        found = np.array(sorted(entries), np.int64)
        return Block(ids, list(terms), np.searchsorted(found[:, 0], np.arange(len(terms) + 1)), found[:, 1], found[:, 2])

    whole = items.groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text"))
    for row in whole.toLocalIterator():
        own = Counter(terms_of(row["text"]))
        if terms and len(terms) + len(own) > block_terms:
            yield block()
            terms, ids, entries = {}, [], []
        entries += [(terms.setdefault(term, len(terms)), len(ids), n) for term, n in own.items()]
        ids.append(row["item_id"])
    if terms:
        yield block()


def rank_documents(docs: DataFrame, items: DataFrame, *, top: int = 20, block_terms: int = 50_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents of every item, from rank 1.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased. A term weighs
    more the fewer documents hold it; its repeats in a document count less and less, and the less the longer the
    document. Only scores above 0 are ranked, and equal ones by ascending doc_id, those without one last. Null and
    empty texts have no terms; an item without any gets no rows. Rows that share an item_id are one item with all their
    texts; repeated texts count once.

    All items are handled together while they hold at most ``block_terms`` distinct terms. More of them take
    further passes over the documents, so that what is sent to each task stays bounded.
    """
    kinds = [table.schema[name].dataType.simpleString() for table, name in ((items, "item_id"), (docs, "doc_id"))]
    columns = f"item_id {kinds[0]}, doc_id {kinds[1]}, score bigint"
    scored = [_score(docs, block, top, columns) for block in _blocks(items, block_terms)]
    best = reduce(DataFrame.unionByName, scored, docs.sparkSession.createDataFrame([], columns))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """(doc_id, length, found): the number of all terms of each document, and how often it holds each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    built: list[ahocorasick.Automaton] = []  # once per task

    def count(texts: list[str]) -> list[pa.Array]:
        if not built:
            built.append(find_whole(shared.value))
        lengths, found = [], []
        for text in texts:
            plain = text.encode().translate(WORD_BYTES)
            lengths.append(len(plain.split()))
            found.append(Counter(number for _, number in built[0].iter(f" {plain.decode('latin-1')} ")))
        pairs = pa.StructArray.from_arrays([pa.array([t for own in found for t in own], pa.int32()),
                                            pa.array([n for own in found for n in own.values()], pa.int32())], ["term", "times"])
        return [pa.array(lengths, pa.int64()), lists([len(own) for own in found], pairs)]

    return map_texts(docs, "length bigint, found array<struct<term:int,times:int>>", count)


def _score(docs: DataFrame, block: Block, top: int, columns: str) -> DataFrame:
    """The best documents that each task finds for the items of ``block``."""
    counted, _ = materialize(count_terms(docs, block.terms), "term-counts")
    filled, length = counted.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(block.terms), np.int64)
    for row in counted.select(F.explode("found.term").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * filled + 2) / (2 * row["count"] + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((block, weights))
    id_kind = docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weight = shared.value
        widths, values = np.diff(own.starts), np.repeat(weight, np.diff(own.starts)) * own.times
        floor = np.ones(len(own.ids), np.int64)  # the least score that may still count
        kept = pa.table({"item": pa.array([], pa.int64()), "score": pa.array([], pa.int64()), "doc_id": pa.array([], id_kind)})
        waiting, held = [kept], 0

        def settle() -> pa.Table:
            ranked = pa.concat_tables(waiting).sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
            item = np.asarray(ranked["item"])
            place = np.arange(len(item)) - np.searchsorted(item, item)
            last = np.flatnonzero(place == top - 1)
            floor[item[last]] = np.asarray(ranked["score"])[last]
            return ranked.filter(pa.array(place < top))

        for batch in batches:
            found = batch.column("found")
            edges, flat = np.cumsum([0, *found.value_lengths().to_pylist()]), found.flatten()
            terms, times = np.asarray(flat.field("term")), np.asarray(flat.field("times")).astype(np.int64)
            for row, n in enumerate(batch.column("length").to_pylist()):
                if edges[row] == edges[row + 1]:
                    continue
                term, tf = terms[edges[row]:edges[row + 1]], times[edges[row]:edges[row + 1]]
                m = 100 - 25 + 25 * n * filled // length
                parts = 1_000_000_000 * tf // (1000 * tf + 12 * m)
                width = widths[term]  # entries of each term, laid end to end
                at = np.arange(width.sum()) + np.repeat(own.starts[term] - np.cumsum(width) + width, width)
                scores = np.zeros(len(floor), np.int64)
                np.add.at(scores, own.items[at], values[at] * np.repeat(parts, width))
                good = np.flatnonzero(scores >= floor)
                waiting.append(pa.table({"item": good, "score": scores[good],
                                         "doc_id": batch.column("doc_id").slice(row, 1).take(pa.array(np.zeros(len(good), np.int64)))}))
                held += len(good)
                if held > 4 * top * len(floor) + 10_000:
                    waiting, held = [settle()], 0
        kept = settle()
        for part in kept.to_batches(10_000):
            yield pa.record_batch([pa.array([own.ids[i] for i in part.column("item").to_pylist()], item_kind),
                                   part.column("doc_id"), part.column("score")], ["item_id", "doc_id", "score"])

    item_kind = pa.array(block.ids).type
    return counted.mapInArrow(best, columns)
