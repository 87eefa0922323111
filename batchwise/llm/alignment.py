"""Aligning the tokens of two tokenizers on the same text.

Both token sequences are laid over the bytes of the text. A sparse matrix tells which bytes each token covers;
the product of one tokenizer's matrix with the other's transposed links the tokens that overlap. Where tokens of
both end at the same byte, the text falls into groups, and the product over groups links all tokens of a group.
The number of documents that hold two token ids linked tells how usual a link is.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import lists, map_texts
from batchwise.llm.vocabulary import most_frequent
from batchwise.sources.filesystem import materialize

#: How byte-level vocabularies cut text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Sparse:
    """A matrix of zeros and ones by rows: row i has ones in columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Sparse:
        counts = np.bincount(self.columns, minlength=self.width)
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Sparse(np.concatenate([[0], np.cumsum(counts)]), rows[order], len(self.starts) - 1)

    def linked(self, other: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """The places (row, column) where the product with ``other`` isn't zero, in order.

        Row by row: each one of a row here brings in the row of ``other`` that its column names.
        """
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        sizes = np.diff(other.starts)[self.columns]
        at = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - np.cumsum(sizes) + sizes, sizes)
        places = np.repeat(rows, sizes) * other.width + other.columns[at]
        if np.any(places[1:] < places[:-1]):
            places = np.sort(places)
        places = places[np.flatnonzero(np.diff(places, prepend=-1))]
        return places // other.width, places % other.width


def incidence(ends: np.ndarray) -> Sparse:
    """Which bytes each token covers, from the ends of tokens that follow one another from byte 0."""
    total = int(ends[-1]) if len(ends) else 0
    return Sparse(np.concatenate([[0], ends]), np.arange(total), total)


def groups_of(ends: np.ndarray, shared: np.ndarray) -> Sparse:
    """Which group each token belongs to; ``shared`` holds the ends of the groups."""
    return Sparse(np.arange(len(ends) + 1), np.searchsorted(shared, ends), len(shared))


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The byte-level tokenizer of a .json file without its special tokens, and the bytes of every token."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # bytes written as themselves
    hidden = [b for b in range(256) if b not in shown]  # the others follow from U+0100 on
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(byte_of[c] for c in "".join(pair if isinstance(pair, list) else pair.split(" ")))]
              for pair in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids must follow the order of merges")
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}), tokens


@lru_cache(maxsize=2)
def piece_tokens(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The tokenizer of a .model file and the bytes of every piece."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return model, pieces


@dataclass
class Alignment:
    """Tokens of one text by both tokenizers, and their links, as positions in ``a`` and ``b``."""

    a: np.ndarray
    b: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    overlaps: tuple[np.ndarray, np.ndarray]

    def in_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that share a group."""
        n = int(self.a_groups[-1]) + 1 if len(self.a) else 0
        one = Sparse(np.arange(len(self.a) + 1), self.a_groups, n)
        return one.linked(Sparse(np.arange(len(self.b) + 1), self.b_groups, n).transposed())


class Aligner:
    """Encodes texts with both tokenizers and links their tokens."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.one, self.one_bytes = byte_tokens(bytes_path)
        self.two, self.two_bytes = piece_tokens(pieces_path)
        self.one_sizes, self.two_sizes = (np.array([*map(len, x)], np.int64) for x in (self.one_bytes, self.two_bytes))
        # every id with each sign that may follow it: a , or | after the first kind, a , or ; after the second
        self.signs = [f"{i}{sign}" for n, signs in ((len(self.one_bytes), ",|"), (len(self.two_bytes), ",;"))
                      for i in range(n) for sign in signs]

    def align(self, texts: list[str]) -> Iterator[Alignment]:
        """The second tokenizer adds a space before the text, so the first one gets it too. A text that is empty,
        or that one of them does not give back byte for byte, has no tokens."""
        for text, b in zip(texts, self.two.encode(texts, num_threads=1)):
            a, whole = self.one.encode_ordinary(f" {text}"), f" {text}".encode()
            if not text or b"".join(map(self.one_bytes.__getitem__, a)) != whole or b"".join(map(self.two_bytes.__getitem__, b)) != whole:
                a = b = []
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            a_ends, b_ends = np.cumsum(self.one_sizes[a]), np.cumsum(self.two_sizes[b])
            shared = a_ends[np.isin(a_ends, b_ends, assume_unique=True)]
            yield Alignment(a, b, groups_of(a_ends, shared).columns, groups_of(b_ends, shared).columns,
                            incidence(a_ends).linked(incidence(b_ends).transposed()))

    def written(self, found: Alignment) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, those of the first tokenizer before those of the second."""
        if not len(found.a):
            return ""
        a_last, b_last = (np.append(g[1:] != g[:-1], True) for g in (found.a_groups, found.b_groups))
        signs = np.empty(len(found.a) + len(found.b), np.int64)
        signs[np.arange(len(found.a)) + np.searchsorted(found.b_groups, found.a_groups)] = 2 * found.a + a_last
        signs[np.arange(len(found.b)) + np.searchsorted(found.a_groups, found.b_groups, "right")] = (
            2 * (len(self.one_bytes) + found.b) + b_last)
        return "".join(map(self.signs.__getitem__, signs.tolist()))[:-1]


LINKS = "array<struct<a:int,b:int,times:int>>"


def align_texts(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links) for every row of ``docs`` (doc_id, text).

    links holds the pairs of token ids that overlap, each with the number of times that it does. Null, empty and
    changed texts have no tokens; their groups_sha256 is ''. The files must exist on every executor.
    """
    held: list[Aligner] = []  # once per task

    def run(texts: list[str]) -> list[pa.Array]:
        if not held:
            held.append(Aligner(bytes_path, pieces_path))
        rows, keys, times = [], [], []
        for found in held[0].align(texts):
            one, two = found.overlaps
            pairs, n = np.unique((found.a[one] << 32) + found.b[two], return_counts=True)
            keys.append(pairs)
            times.append(n)
            digest = hashlib.sha256(held[0].written(found).encode()).hexdigest() if len(found.a) else ""
            rows.append((len(found.a), len(found.b), int(found.a_groups[-1]) + 1 if len(found.a) else 0, len(one), digest))
        sizes, key = [*map(len, keys)], np.concatenate(keys)
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (key >> 32, key & 0xFFFFFFFF, np.concatenate(times))],
                                           ["a", "b", "times"])
        return [*map(pa.array, zip(*rows)), lists(sizes, links)]

    return map_texts(docs, f"n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links {LINKS}", run)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): how many documents hold the ids linked, and whether no other b has more with this a."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def align_corpus(docs: DataFrame, bytes_path: str, pieces_path: str, *, frequent: int = 1_000_000) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    count_sum adds up, over the document's links, how many documents hold the same two ids linked; n_best counts the
    links that are the most usual one of their first id, ties included. The ``frequent`` most frequent pairs go to
    every task, the others are joined. Null, empty and changed texts are as in ``align_texts``.
    """
    aligned, _ = materialize(align_texts(docs, bytes_path, pieces_path).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts, _ = materialize(link_counts(aligned), "link-counts")
    key = (F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("key")
    common = most_frequent(counts.withColumn("piece", F.struct("a", "b")), frequent).select(key, "n", "best").toArrow()
    last = (np.iinfo(np.int64).max, 0, False)  # no pair has this key, so every search ends before the end
    keys, n, best = (np.append(common.column(i).to_numpy(), last[i]) for i in range(3))
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], n[order], best[order]))
    sums = ["count_sum", "n_best"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in batches:
            links = batch.column("links")
            flat, rows = links.flatten(), np.repeat(np.arange(batch.num_rows), np.asarray(links.value_lengths()))
            a, b, times = (np.asarray(flat.field(c)).astype(np.int64) for c in ("a", "b", "times"))
            own = (a << 32) + b
            at = np.searchsorted(keys, own)
            known = keys[at] == own
            totals = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(totals[0], rows[known], (n[at] * times)[known])
            np.add.at(totals[1], rows[known], (best[at] * times)[known])
            rare = lists(np.bincount(rows[~known], minlength=batch.num_rows).tolist(), flat.filter(pa.array(~known)))
            yield pa.record_batch([batch.column("row"), *map(pa.array, totals), rare], ["row", *sums, "rare"])

    summed, _ = materialize(aligned.select("row", "links").mapInArrow(
        add_up, f"row bigint, count_sum bigint, n_best bigint, rare {LINKS}"), "link-sums")
    rare = (summed.where(F.size("rare") > 0).select("row", F.inline("rare")).join(counts, ["a", "b"])
            .select("row", (F.col("n") * F.col("times")).alias("count_sum"), (F.col("best").cast("long") * F.col("times")).alias("n_best")))
    totals = summed.select("row", *sums).unionByName(rare).groupBy("row").agg(*(F.sum(c).alias(c) for c in sums))
    return (aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").join(totals, "row")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
