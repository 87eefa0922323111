"""Documents with nearly the same words: a Jaccard join over five-word shingles.

Documents meet in tiles named by pairs of minimum hashes, which similar sets share with near certainty
(two sets at the threshold miss each other about twice in a million). Inside a tile they are ordered by
size, so that each is only compared with sizes it can match. Every set carries a bitmap in which each
shingle flips one bit: the bits in which two bitmaps differ can't outnumber the shingles in which the
sets differ, which bounds their overlap from above. Only pairs that pass are checked exactly, by
intersecting sorted arrays of shingles.

Two rounds check the most promising partner that a document has outside its own group, and join the
groups that are linked. Large groups of near copies grow together this way with few pairs for each
document. A last round then checks all remaining pairs between different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import lists, map_texts
from batchwise.llm.tiles import each_tile, in_tiles, shared_tiles
from batchwise.operators.graph import connected_components
from batchwise.sources.filesystem import materialize

WORDS = 5
KEYS = 16
_MIXERS = np.random.default_rng(5).integers(1, 1 << 63, 2 * KEYS + WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Word to a 64-bit hash, remembered for the most recent words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of the text's five-word shingles.

    Words are separated by ASCII white space and A-Z are lower-cased. One to four words make a single
    shingle; a null text or one without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    if len(words) < WORDS:
        hashes = np.concatenate([hashes, np.zeros(WORDS - len(words), np.uint64)]) if words else hashes
    n = max(0, len(hashes) - WORDS + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(WORDS):
        mixed = (mixed ^ (hashes[i:i + n] + _MIXERS[i])) * _MIXERS[i]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def parity_bitmap(own: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle flips one bit, with 3 to 6 bits per shingle, 64 at least."""
    bits = 64
    while bits < 3 * len(own):
        bits *= 2
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _meeting_keys(own: np.ndarray) -> np.ndarray:
    lowest = np.array([(own * m).min() for m in _MIXERS[WORDS:]], np.uint64)
    first, second = lowest[:KEYS], lowest[KEYS:]
    return ((first ^ (second * _MIXERS[0])) * _MIXERS[1] + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, bitmap, keys) for every row; the last three are null for empty sets."""

    def sketch(texts: list[str]) -> list[pa.Array]:
        rows = []
        for own in map(shingles, texts):
            rows.append((len(own), xxhash.xxh3_128_digest(own), parity_bitmap(own).tobytes(), _meeting_keys(own))
                        if len(own) else (0, None, None, None))
        return [pa.array(column, kind) for column, kind in zip(
            zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())))]

    return map_texts(docs, "n_shingles bigint, digest binary, bitmap binary, keys array<bigint>", sketch)


def _distances(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many bits a bitmap differs from each of several equally long or shorter ones.

    Folding a bitmap in half gives the bitmap of half the length.
    """
    while len(one) > others.shape[1]:
        one = one[: len(one) // 2] ^ one[len(one) // 2:]
    return np.bitwise_count(others ^ one).sum(axis=1, dtype=np.int64)


def _candidates(tile: pa.Table, percent: int, one_each: bool) -> Iterator[tuple[int, int]]:
    """Pairs of ids in a tile, from different groups, that the bound lets pass: the best for each row, or all.

    The rows are in the order of their sizes.
    """
    ids, sizes, parts, groups = (np.asarray(tile.column(c)) for c in ("id", "size", "part", "grp"))
    across = tile.column("low")[0].as_py() != tile.column("high")[0].as_py()
    maps = [np.frombuffer(b, np.uint64) for b in tile.column("bitmap").to_pylist()]
    lengths = np.array([len(m) for m in maps])
    blocks = {n: np.stack([m for m in maps if len(m) == n]) for n in np.unique(lengths).tolist()}
    begins = {n: int(np.argmax(lengths == n)) for n in blocks}
    lowest = np.searchsorted(sizes, -(-sizes * percent // 100))
    for i in range(1, len(ids)):
        best = None
        for n, block in blocks.items():
            first, last = max(lowest[i], begins[n]), min(i, begins[n] + len(block))
            if first >= last:
                continue
            apart = _distances(maps[i], block[first - begins[n]:last - begins[n]])
            # overlap >= p/100 of the union  <=>  (100 + p) * differing shingles <= (100 - p) * both sizes
            passed = (100 + percent) * apart <= (100 - percent) * (sizes[first:last] + sizes[i])
            passed &= groups[first:last] != groups[i]
            if across:
                passed &= parts[first:last] != parts[i]
            found = np.flatnonzero(passed)
            if one_each and len(found):
                at = found[np.argmin(apart[found])]
                here = (apart[at], ids[first + at])
                best = min(best, here) if best else here
            elif not one_each:
                for at in found:
                    yield min(ids[first + at], ids[i]), max(ids[first + at], ids[i])
        if best:
            yield min(best[1], ids[i]), max(best[1], ids[i])


def _pairs(tiles: DataFrame, percent: int, one_each: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in each_tile(batches):
            if found := list(_candidates(tile, percent, one_each)):
                yield pa.record_batch(list(map(pa.array, np.array(found, np.int64).T)), ["a", "b"])

    return in_tiles(tiles, "size", "id").mapInArrow(run, "a bigint, b bigint").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets overlap enough, by exact intersection of sorted arrays."""

    def similar(ones: pd.Series, others: pd.Series) -> pd.Series:
        out = []
        for one, other in zip(ones, others):
            at = np.searchsorted(other, one)
            both = int((other[np.minimum(at, len(other) - 1)] == one).sum())
            out.append(100 * both >= percent * (len(one) + len(other) - both))
        return pd.Series(out, dtype=bool)

    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("own").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("own").alias("other")), "b"))
    return both.where(F.pandas_udf(similar, "boolean")("one", "other")).select("a", "b")


def _shingle_sets(docs: DataFrame, pairs: DataFrame, known: DataFrame | None) -> DataFrame:
    """(id, own): the sorted shingles of every document in ``pairs``, and those already ``known``.

    Each round can name documents that no earlier one did; only theirs are added.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if known:
        wanted = wanted.join(known.select(F.col("id").alias("doc_id")), "doc_id", "left_anti")
    own = map_texts(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "own array<bigint>",
                    lambda texts: [lists([np.sort(shingles(t).view(np.int64)) for t in texts])])
    added, _ = materialize(own.withColumnRenamed("doc_id", "id").where(F.size("own") > 0), "shingles")
    return known.unionByName(added) if known else added


def _groups(links: DataFrame) -> DataFrame:
    return connected_components(links.sparkSession, links, "a", "b").select(
        F.col("handle").alias("id"), F.col("component").alias("grp"))


def near_duplicates(docs: DataFrame, *, percent: int = 75, tile_rows: int = 20_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets overlap in at least ``percent`` of their union.
    component_id is the smallest doc_id that links lead to, the row's own included. Equal sets are joined
    as one. Empty sets link with nothing. Rows without a doc_id take the component of their equals, or
    null; rows that repeat a doc_id with other texts are linked through it.
    """
    rows, _ = materialize(sketch_documents(docs.select("doc_id", "text")), "sketches")
    equal = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"), *(
        F.first(c).alias(c) for c in ("n_shingles", "bitmap", "keys")))
    equal, _ = materialize(equal.withColumnRenamed("n_shingles", "size"), "equal-sets")
    known = equal.where("id IS NOT NULL")
    tiles, _ = materialize(shared_tiles(known.select(F.explode("keys").alias("key"), "id"), tile_rows), "tiles")
    tiles = tiles.join(known.select("id", "size", "bitmap"), "id")

    links, sets, groups = None, None, known.select("id", F.col("id").alias("grp"))
    for one_each in (True, True, False):
        labelled = tiles.join(groups, "id", "left").withColumn("grp", F.coalesce("grp", "id"))
        pairs, _ = materialize(_pairs(labelled, percent, one_each), "pairs")
        sets = _shingle_sets(docs, pairs, sets)
        found, _ = materialize(_confirmed(pairs, sets, percent), "links")
        links = links.unionByName(found) if links else found
        groups = _groups(links)
    members = equal.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("grp", "id").alias("grp"))
    return rows.select("doc_id", "n_shingles", "digest").join(members, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("grp", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` from each group of near duplicates, that with the smallest doc_id, columns unchanged.

    Rows that repeat this doc_id are one document, of which one row stays. Rows without a doc_id have no
    order; one row of each distinct text stays.
    """
    kept = near_duplicates(docs, **options).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL").dropDuplicates(["text"]))
