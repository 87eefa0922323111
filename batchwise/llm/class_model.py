"""Scoring text with a class-based bigram model.

The probability of a word is that of its class after the class before, times that of the word in its
class. Exchange clustering gives the most frequent words their classes: each word in turn moves to the
class that makes the text most likely. Every other word seen in training then moves to the class that
suits its neighbours best. Only words never seen belong to the class of their ending, so that a text of
any words has a finite score. Both factors are smoothed and sum to one.

The most frequent words go to every task. The others are looked up once for all texts, those to learn from and
those to score alike; what is kept of a text are then the numbers of its class pairs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import ROWS, lists, map_texts
from batchwise.llm.vocabulary import count_pieces, most_frequent
from batchwise.sources.filesystem import delete, materialize

END = b""  # closes every text, and stands before its first word


def words_of(texts: list[str]) -> Iterable[list[bytes]]:
    """Words between ASCII white space with A-Z lower-cased, as UTF-8, and an end after each text."""
    for text in texts:
        yield [*text.encode().lower().split(), END]


class Endings(dict):
    """The symbol for every two last bytes of words without one of their own."""

    def __init__(self, first: int, endings: int):
        super().__init__()
        self.first, self.endings = first, endings

    def __missing__(self, last: bytes) -> int:
        self[last] = symbol = self.first + zlib.crc32(last) % self.endings
        return symbol


def look_up(numbers: dict[bytes, int], words: list[bytes], other: Callable[[bytes], int]) -> np.ndarray:
    """The number of each word; ``other`` gives those that ``numbers``, none of them negative, doesn't hold."""
    found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
    missing = np.flatnonzero(found < 0)
    found[missing] = [other(words[i]) for i in missing.tolist()]
    return found


class Symbols(dict):
    """Word to symbol: clustered words have their own, all others that of their last two bytes."""

    def __init__(self, clustered: list[bytes], endings: int):
        super().__init__((word, i) for i, word in enumerate(clustered))
        self.first, self.ending = len(clustered), Endings(len(clustered), endings)

    def of(self, words: list[bytes]) -> np.ndarray:
        ending = self.ending
        return look_up(self, words, lambda w: ending[w[-2:]])


def exchange(follows: np.ndarray, movable: int, classes: int, sweeps: int = 8) -> np.ndarray:
    """A class for each symbol, from ``follows[a, b]``, how often symbol b comes after symbol a.

    The first ``movable`` symbols start in classes of similar frequency and are exchanged between the
    first ``classes`` classes until none moves; every other symbol keeps a class of its own.
    """
    n = len(follows)
    own = np.concatenate([np.arange(movable) % classes, classes + np.arange(n - movable)])
    total = classes + n - movable
    table = np.zeros((total, total))
    np.add.at(table, (own[:, None], own[None, :]), follows)

    def weigh(x):
        return x * np.log(np.maximum(x, 1e-300))

    candidates = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for word in range(movable):
            after = np.bincount(own, follows[word], total)
            before = np.bincount(own, follows[:, word], total)
            self_loop, old = follows[word, word], own[word]
            after[old] -= self_loop
            before[old] -= self_loop
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_loop
            rows, columns = table[:classes], table[:, :classes].T
            gain = (weigh(rows + after) - weigh(rows)).sum(1) + (weigh(columns + before) - weigh(columns)).sum(1)
            same, to, back = table[candidates, candidates], after[:classes], before[:classes]
            gain += weigh(same + to + back + self_loop) + weigh(same) - weigh(same + to) - weigh(same + back)
            out, into = rows.sum(1), columns.sum(1)
            gain -= weigh(out + after.sum() + self_loop) - weigh(out) + weigh(into + before.sum() + self_loop) - weigh(into)
            new = int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += self_loop
            own[word] = new
            moved += new != old
        if not moved:
            break
    return own


CLASS_BITS = 16  # a word's code is its count, shifted by these, plus its class


@dataclass
class ClassModel:
    """What tasks need besides the table of rare words."""

    known: dict[bytes, int]  # codes of the frequent words
    symbols: Symbols
    classes: list[int]  # of each symbol
    sizes: np.ndarray  # log10 of each class's smoothed number of tokens
    tokens: int
    distinct: int

    def rare(self, words: list[bytes]) -> list[bytes]:
        """The distinct words whose codes the model doesn't hold, in order."""
        return sorted(set(words).difference(self.known))

    def codes(self, words: list[bytes], rare: dict[bytes, int]) -> np.ndarray:
        """The code of each word; those in neither dictionary have count 0 and the class of their ending."""
        ending, own, more = self.symbols.ending, self.classes, rare.get
        return look_up(self.known, words, lambda w: code if (code := more(w)) is not None else own[ending[w[-2:]]])


def place_words(docs: DataFrame, *, clustered: int = 1000, classes: int = 48, endings: int = 96,
                frequent: int = 200_000) -> tuple[ClassModel, DataFrame, str]:
    """The model of every ``text`` of ``docs``, the table (piece, n, class) of all their words, and its path.

    The ``clustered`` most frequent words are exchanged between ``classes`` classes, with ``endings``
    more for the rest. All other words are then placed by their neighbours. The ``frequent`` most frequent
    words are part of the model.
    """
    counts, path = materialize(count_pieces(docs, words_of, "binary"), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    symbols = Symbols([bytes(r["piece"]) for r in most_frequent(counts, clustered).toLocalIterator()], endings)
    size = symbols.first + endings
    follows = _square(_neighbours(docs, symbols, size), size)
    own = exchange(follows, symbols.first, min(classes, max(1, symbols.first)))
    total = int(own.max()) + 1
    between = np.zeros((total, total))
    np.add.at(between, (own[:, None], own[None, :]), follows)

    first = docs.sparkSession.createDataFrame([(bytearray(w), int(own[i])) for w, i in symbols.items()], "piece binary, class int")
    placed = _placed(_contexts(docs, symbols, own, total), symbols, own, between)
    words, words_path = materialize(counts.join(placed.unionByName(first), "piece"), "word-classes")
    delete(docs.sparkSession, path)
    known = {bytes(r["piece"]): r["n"] << CLASS_BITS | r["class"] for r in most_frequent(words, frequent).toLocalIterator()}
    inside = np.zeros((2, total))  # tokens and distinct words of each class
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toLocalIterator():
        inside[:, row["class"]] = row["n"], row["words"]
    sizes = np.log10(inside[0] + 0.5 * (inside[1] + 1))
    return ClassModel(known, symbols, own.tolist(), sizes, tokens, distinct), words, words_path


def _square(pairs: DataFrame, size: int) -> np.ndarray:
    table, found = np.zeros(size * size), pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table[np.asarray(found.column("pair"))] = np.asarray(found.column("n"))
    return table.reshape(size, size)


def _counted(seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(pair, n) for the places of ``seen`` that aren't zero."""
    found = np.flatnonzero(seen)
    for start in range(0, len(found), 100_000):
        part = found[start:start + 100_000]
        yield pa.record_batch([pa.array(part), pa.array(seen[part])], ["pair", "n"])


WORDS_AT_ONCE = 20_000


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """The words of some whole texts at a time, end to end."""
    held: list[bytes] = []
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            for words in words_of([t or "" for t in batch.column("text").slice(start, ROWS).to_pylist()]):
                held += words
                if len(held) >= WORDS_AT_ONCE:
                    yield held
                    held = []
    if held:
        yield held


def _neighbours(docs: DataFrame, symbols: Symbols, size: int) -> DataFrame:
    """(pair, n) of each task: how often symbol pair % size comes after symbol pair // size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, before = np.zeros(size * size, np.int64), symbols.of([END])
        for words in _split(batches):
            own = symbols.of(words)
            np.add.at(seen, np.concatenate([before, own[:-1]]) * size + own, 1)
        yield from _counted(seen)

    return docs.select("text").mapInArrow(run, "pair bigint, n bigint")


def _contexts(docs: DataFrame, symbols: Symbols, own: np.ndarray, total: int, at_once: int = 1_000_000) -> DataFrame:
    """(piece, near) for words without a symbol of their own: two bytes for each word beside them. These hold the
    class of a word before, or ``total`` more than the class of a word after."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, keys, held = {}, [], 0
        start = own[symbols.of([END])]
        for words in _split(batches):
            found = symbols.of(words)
            classes, at = own[found], np.flatnonzero(found >= symbols.first)
            ids = np.array([numbers.setdefault(words[i], len(numbers)) for i in at.tolist()], np.int64) * (2 * total)
            keys += [ids + np.concatenate([start, classes[:-1]])[at], ids + total + np.append(classes[1:], start)[at]]
            held += 2 * len(at)
            if held >= at_once:
                yield from table(numbers, keys)
                numbers, keys, held = {}, [], 0
        if held:
            yield from table(numbers, keys)

    def table(numbers: dict, keys: list) -> Iterator[pa.RecordBatch]:
        key = np.sort(np.concatenate(keys))
        near = (key % (2 * total)).astype(np.uint16).tobytes()
        ends = 2 * np.searchsorted(key, np.arange(len(numbers) + 1) * 2 * total)
        pieces = [*numbers]
        for i in range(0, len(pieces), 20_000):
            cuts = ends[i:i + 20_001].tolist()
            yield pa.record_batch([pa.array(pieces[i:i + 20_000], pa.binary()),
                                   pa.array([near[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["piece", "near"])

    return docs.select("text").mapInArrow(run, "piece binary, near binary")


def _placed(contexts: DataFrame, symbols: Symbols, own: np.ndarray, between: np.ndarray) -> DataFrame:
    """(piece, class): the class that gains most from each word of ``contexts``.

    Such a word is small against a class, so the gain is the log-likelihood of its neighbours there. In
    the class of its ending, its own occurrences are taken out first. The rows of a word follow one another
    and are added up as they come, so that a frequent word takes no more memory than any other.
    """
    total = len(between)

    def fit(table):  # rows: neighbours before, then after; columns: classes
        return np.log((np.maximum(table, 0) + 0.1) / (np.maximum(table, 0).sum(0) + 0.1 * total))

    weights = np.concatenate([fit(between), fit(between.T)])
    counts = np.concatenate([between, between.T])
    sums = np.stack([between.sum(0), between.sum(1)])

    def best(pieces: list[bytes], near: np.ndarray) -> pa.RecordBatch:
        gain = near @ weights
        old = own[[symbols.ending[w[-2:]] for w in pieces]]
        row, at = np.nonzero(near)
        n, side = near[row, at], at // total
        others = sums[side, old[row]] - np.stack([near[:, :total].sum(1), near[:, total:].sum(1)])[side, row]
        rest = np.log((np.maximum(counts[at, old[row]] - n, 0) + 0.1) / (np.maximum(others, 0) + 0.1 * total))
        gain[np.arange(len(old)), old] = np.bincount(row, n * rest, len(old))
        return pa.record_batch([pa.array(pieces, pa.binary()), pa.array(gain.argmax(1).astype(np.int32))], ["piece", "class"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = [], np.zeros((0, 2 * total))  # the word that may go on in the next rows
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                part = batch.slice(first, 2048)
                pieces, near = last + part.column("piece").to_pylist(), part.column("near").to_pylist()
                new = np.array([True] + [a != b for a, b in zip(pieces, pieces[1:])])
                row = np.cumsum(new) - 1
                table = np.zeros((row[-1] + 1, 2 * total))
                table[:len(last)] = seen
                np.add.at(table, (np.repeat(row[len(last):], [len(n) // 2 for n in near]), np.frombuffer(b"".join(near), np.uint16)), 1)
                names = [pieces[i] for i in np.flatnonzero(new)]
                if len(names) > 1:
                    yield best(names[:-1], table[:-1])
                last, seen = names[-1:], table[-1:]
        if last:
            yield best(last, seen)

    return contexts.repartition("piece").sortWithinPartitions("piece").mapInArrow(run, "piece binary, class int")


def _with_rare(docs: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """``docs`` with a column rare: (at, code) for the training words among ``model.rare`` of each text.

    Two hashes of a row name it, so only these travel with its words; rows that share them are equal.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    named = docs.withColumn("row", F.struct(F.xxhash64("doc_id", "text").alias("a"), F.hash("doc_id", "text").alias("b")))

    def missing(texts: list[str]) -> list[pa.Array]:
        found = [shared.value.rare(own) for own in words_of(texts)]
        return [lists([len(f) for f in found], pa.array([w for f in found for w in f], pa.binary()))]

    rare = map_texts(named.select(F.col("row").alias("doc_id"), "text"), "pieces array<binary>", missing)
    code = (F.shiftleft("n", CLASS_BITS) + F.col("class")).alias("code")
    rare = (rare.select(F.col("doc_id").alias("row"), F.posexplode("pieces").alias("at", "piece"))
            .join(words.select("piece", code), "piece").groupBy("row").agg(F.collect_list(F.struct("at", "code")).alias("rare")))
    return named.join(rare, "row", "left").drop("row")


def _code_texts(docs: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """(doc_id, learn, n_tokens, n_known, single, inside, pairs, times) for every row of ``docs`` (doc_id, text, learn).

    single and inside add up the log10 counts of words and the log10 sizes of their classes. pairs holds the
    neighbouring classes, the first one times the number of classes plus the second, and times how often they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def coded(words: list[bytes], ends: list[int], rare: dict[bytes, int]) -> list[np.ndarray]:
        """The numbers of some texts, the length of each one's list of pairs, and these lists end to end."""
        m, mask = shared.value, (1 << CLASS_BITS) - 1
        codes, starts, total = m.codes(words, rare), [0, *ends[:-1]], len(m.sizes)
        seen, classes, lengths = codes >> CLASS_BITS, codes & mask, np.diff([0, *ends])
        before = np.concatenate([classes[-1:], classes[:-1]])  # every text closes with an end, as it begins after one
        pair, times = np.unique((np.repeat(np.arange(len(ends)), lengths) * total + before) * total + classes, return_counts=True)
        return [lengths, np.add.reduceat((seen > 0).astype(np.int64), starts), np.add.reduceat(np.log10(seen + 0.5), starts),
                np.add.reduceat(m.sizes[classes], starts), np.bincount(pair // total ** 2, minlength=len(ends)),
                (pair % total ** 2).astype(np.int32), times.astype(np.int32)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                found = part.column("rare")
                flat, ends = found.flatten(), np.cumsum([0, *(n or 0 for n in found.value_lengths().to_pylist())]).tolist()
                at, code = flat.field("at").to_pylist(), flat.field("code").to_pylist()
                done, words, texts, codes_of = [], [], [], {}
                for own, a, b in zip(words_of([t or "" for t in part.column("text").to_pylist()]), ends, ends[1:]):
                    if b > a:
                        rare = m.rare(own)
                        codes_of.update((rare[i], c) for i, c in zip(at[a:b], code[a:b]))
                    words += own
                    texts.append(len(words))
                    if len(words) >= WORDS_AT_ONCE:
                        done.append(coded(words, texts, codes_of))
                        words, texts, codes_of = [], [], {}
                if words:
                    done.append(coded(words, texts, codes_of))
                *numbers, sizes, pairs, times = map(np.concatenate, zip(*done))
                yield pa.record_batch([part.column("doc_id"), part.column("learn"), *map(pa.array, numbers),
                                       lists(sizes, pa.array(pairs)), lists(sizes, pa.array(times))],
                                      ["doc_id", "learn", "n_tokens", "n_known", "single", "inside", "pairs", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_rare(docs, model, words).mapInArrow(run, f"doc_id {kind}, learn boolean, n_tokens bigint, n_known bigint, single double, "
                                                          "inside double, pairs array<int>, times array<int>")


def _transitions(coded: DataFrame, total: int) -> np.ndarray:
    """log10 P(class | class before), from the texts to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(total * total, np.int64)
        for batch in batches:
            np.add.at(seen, np.asarray(batch.column("pairs").flatten()), np.asarray(batch.column("times").flatten()))
        yield from _counted(seen)

    between = _square(coded.where("learn").select("pairs", "times").mapInArrow(run, "pair bigint, n bigint"), total)
    return np.log10((between + 0.1) / (between.sum(1, keepdims=True) + 0.1 * total))


def score_texts(docs: DataFrame, learn: Column, **options) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity) for every row of ``docs`` (doc_id, text).

    The model is learned from the rows where ``learn`` is true, with the options of ``place_words``. Scores are log10
    probabilities of the whole text with its end; a null or empty text is an end alone. base_score takes each
    word by its frequency only. n_known counts the tokens seen in training. perplexity is that of ``score`` per
    token. Without rows to learn from, all words are equally unknown.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    model, words, path = place_words(rows.where("learn"), **options)
    coded, _ = materialize(_code_texts(rows, model, words), "class-pairs")
    delete(spark, path)
    base = math.log10(model.tokens + 0.5 * (model.distinct + 1))
    shared = spark.sparkContext.broadcast(_transitions(coded, len(model.sizes)).reshape(-1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column("pairs")
            row = np.repeat(np.arange(batch.num_rows), np.asarray(pairs.value_lengths()))
            linked = np.bincount(row, shared.value[np.asarray(pairs.flatten())] * np.asarray(batch.column("times").flatten()), batch.num_rows)
            n, single, inside = (np.asarray(batch.column(c)) for c in ("n_tokens", "single", "inside"))
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_tokens"), batch.column("n_known"),
                                   pa.array(single - n * base), pa.array(single + linked - inside)],
                                  ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = coded.drop("learn").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score",
                         "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
