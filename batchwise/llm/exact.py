"""Exact duplicates, found with a cuckoo filter whose hits are verified.

The index of a task holds a short mark of every digest in a cuckoo filter, and beside each mark the place
of the full digest. A digest without a mark is new at once; one with a mark is compared in full. Digests
leave the index again when they are passed on, and a filter that overflows is built anew, twice as large,
from the digests it holds. Tasks first gather the copies they meet themselves, so a text that fills a third
of the table sends one row per task. Then the index of each range of digests gathers the rest.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import map_texts
from batchwise.sources.filesystem import materialize

SLOTS = 4  # marks per bucket
KICKS = 200  # moves before the filter counts as full


class CuckooIndex:
    """A set of digests (bytes of at least eight), each at a place: a small number, free again after its removal."""

    def __init__(self, buckets: int = 1024):
        self.digests: list[bytes | None] = []
        self.free: list[int] = []
        self._clear(buckets)

    def __len__(self) -> int:
        return len(self.digests) - len(self.free)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1  # the number of buckets is a power of two
        self.marks = array("H", bytes(2 * SLOTS * buckets))  # 0: free
        self.places = array("L", bytes(array("L").itemsize * SLOTS * buckets))

    def _slot(self, digest: bytes) -> int:
        """The slot that holds ``digest``, or -1."""
        mark = int.from_bytes(digest[:2]) or 1
        bucket = int.from_bytes(digest[2:8]) & self.mask
        for at in (bucket * SLOTS, self._other(bucket, mark) * SLOTS):
            for slot in range(at, at + SLOTS):
                if self.marks[slot] == mark and self.digests[self.places[slot]] == digest:
                    return slot
        return -1

    def _other(self, bucket: int, mark: int) -> int:
        """The second bucket that may hold ``mark``; from there, the first one."""
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> int:
        """The place of ``digest``, or -1."""
        slot = self._slot(digest)
        return -1 if slot < 0 else self.places[slot]

    def add(self, digest: bytes) -> int:
        """The place given to ``digest``, which must not be in the index yet."""
        if self.free:
            place = self.free.pop()
            self.digests[place] = digest
        else:
            place = len(self.digests)
            self.digests.append(digest)
        if not self._put(digest, place):
            self._grow()
        return place

    def remove(self, digest: bytes) -> int:
        """The place that ``digest`` had, or -1 if it was not in the index."""
        slot = self._slot(digest)
        if slot < 0:
            return -1
        place = self.places[slot]
        self.marks[slot], self.digests[place] = 0, None
        self.free.append(place)
        return place

    def _put(self, digest: bytes, place: int) -> bool:
        mark = int.from_bytes(digest[:2]) or 1
        bucket = int.from_bytes(digest[2:8]) & self.mask
        for kick in range(KICKS):
            for at in (bucket * SLOTS, self._other(bucket, mark) * SLOTS):
                for slot in range(at, at + SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.places[slot] = mark, place
                        return True
            slot = self._other(bucket, mark) * SLOTS + kick % SLOTS  # its mark has to move
            mark, self.marks[slot] = self.marks[slot], mark
            place, self.places[slot] = self.places[slot], place
            bucket = slot // SLOTS
        return False

    def _grow(self) -> None:
        full = False
        while not full:
            self._clear(2 * (self.mask + 1))
            full = all(self._put(digest, place) for place, digest in enumerate(self.digests) if digest is not None)


class CopyCounter:
    """Counts copies by digest, and keeps the largest id of each."""

    def __init__(self):
        self.index, self.ids, self.copies = CuckooIndex(), [], []

    def count(self, digest: bytes, doc_id, copies: int) -> None:
        place = self.index.find(digest)
        if place < 0:
            place = self.index.add(digest)
            if place == len(self.ids):
                self.ids.append(None)
                self.copies.append(0)
            self.ids[place], self.copies[place] = doc_id, copies
            return
        self.copies[place] += copies
        if doc_id is not None and (self.ids[place] is None or doc_id > self.ids[place]):
            self.ids[place] = doc_id

    def release(self, below: int | None = None) -> list[tuple]:
        """Take out and return (digest, id, copies) of all digests, or of those with fewer copies than ``below``."""
        rows = [(digest, self.ids[place], self.copies[place]) for place, digest in enumerate(self.index.digests)
                if digest is not None and (below is None or self.copies[place] < below)]
        if below is None:
            self.__init__()
        else:
            for row in rows:
                self.index.remove(row[0])
        return rows


def _digests(texts: Iterable[str]) -> list[pa.Array]:
    return [pa.array([hashlib.sha256(text.encode().lower()).digest() for text in texts], pa.binary())]


def exact_duplicates(docs: DataFrame, *, at_once: int = 200_000) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical after lower-casing A-Z; a null text is an empty one. keep_id is
    the largest doc_id of the equal texts, group_size their number of rows, kept whether the row has that
    doc_id. Rows that repeat a doc_id with the same text are alike, so they are kept or dropped together. A row
    without a doc_id stays only if no equal text has one. Indexes hold about ``at_once`` digests each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"digest binary, keep_id {kind}, group_size bigint"
    arrow = pa.int64() if kind == "bigint" else None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        digests, ids, copies = zip(*rows)
        return pa.record_batch([pa.array(digests, pa.binary()), pa.array(ids, arrow), pa.array(copies, pa.int64())],
                               ["digest", "keep_id", "group_size"])

    def in_batches(rows: list[tuple], size: int = 20_000) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(rows), size):
            yield batch_of(rows[start:start + size])

    def gather_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies within a task. When the index is full, texts without a copy so far leave it first."""
        seen = CopyCounter()
        for batch in batches:
            for doc_id, digest in zip(batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist()):
                seen.count(digest, doc_id, 1)
            if len(seen.index) >= at_once:
                yield from in_batches(seen.release(below=2))
            if len(seen.index) >= at_once // 2:
                yield from in_batches(seen.release())
        yield from in_batches(seen.release())

    def gather_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies within each range of digests; the ranges arrive one after another."""
        seen, current = CopyCounter(), None
        for batch in batches:
            for part, *row in zip(*(batch.column(c).to_pylist() for c in ("part", "digest", "keep_id", "group_size"))):
                if part != current:
                    yield from in_batches(seen.release())
                    current = part
                seen.count(*row)
        yield from in_batches(seen.release())

    rows, _ = materialize(map_texts(docs, "digest binary", _digests), "digests")
    total = rows.count()
    parts = max(total // at_once + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    own = rows.mapInArrow(gather_own, columns).withColumn("part", F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int"))
    groups, _ = materialize(own.repartition("part").sortWithinPartitions("part").mapInArrow(gather_all, columns)
                            .where("group_size > 1"), "copies")
    # fewer than 1000 texts can each make up more than a thousandth of all rows
    common = F.broadcast(groups.where(F.col("group_size") * 1000 > total))
    found = (rows.join(common, "digest").unionByName(
        rows.join(common, "digest", "left_anti").join(groups, "digest", "left")
        .select("digest", "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"))))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
