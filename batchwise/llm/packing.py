"""Best-fit packing of documents into training sequences of a fixed length.

Every document goes into the fullest open bin that still has room and holds neither its source nor
its duplicate cluster, so one sequence never repeats a text or leans on one source. Bins are kept in
the order of their free space and carry the sources and clusters they hold as bitmaps; the search
starts at the tightest bin with room and moves on until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "doc_id bigint, piece int, start bigint, n_bytes bigint, bin bigint, position bigint"


def best_fit(items: list[tuple[int, object, object]], capacity: int) -> list[tuple[int, int]]:
    """(bin, position) for each item of (size, source, cluster) with 1 <= size <= capacity.

    Larger items are placed first, equal ones in the given order. A null source or cluster is
    compatible with everything.
    """
    bits: dict = {}

    def bit(kind: str, value) -> int:
        return 0 if value is None else 1 << bits.setdefault(kind, {}).setdefault(value, len(bits[kind]))

    room: list[tuple[int, int]] = []  # (free space, bin), in order
    sources, clusters, placed = [], [], [(0, 0)] * len(items)
    for i in sorted(range(len(items)), key=lambda i: -items[i][0]):
        size, source, cluster = items[i]
        source_bit, cluster_bit = bit("source", source), bit("cluster", cluster)
        at = bisect_left(room, (size, -1))
        while at < len(room) and (sources[room[at][1]] & source_bit or clusters[room[at][1]] & cluster_bit):
            at += 1
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            free, chosen = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[chosen] |= source_bit
        clusters[chosen] |= cluster_bit
        placed[i] = chosen, capacity - free
        if free > size:
            insort(room, (free - size, chosen))
    return placed


def pack_documents(docs: DataFrame, *, capacity: int = 8192, group_rows: int = 8192, cluster: str | None = None) -> DataFrame:
    """Where each document of ``docs`` (doc_id, text, source) lies: the columns of ``PACKED``.

    Lengths are UTF-8 bytes, and each document takes one more for a separator, so null and empty texts
    have a place too. A document longer than a bin is cut into pieces: bytes ``start`` to start + n_bytes
    of its text lie at ``position`` of ``bin``. Every row gets at least one piece, repeated rows too.
    Duplicates are rows with equal ``cluster`` values, by default with equal texts. Only ids, sources and
    lengths are shuffled. They are dealt by a hash into groups of about ``group_rows`` rows, which are packed
    apart from each other; a frequent source or text is thus spread over all groups. The result doesn't depend
    on how ``docs`` is partitioned.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    same = F.col(cluster) if cluster else F.when(text != "", F.xxhash64(text))
    items = docs.select("doc_id", "source", same.alias("cluster"), (F.octet_length(text) + 1).cast("long").alias("size"))
    groups = -(-max(1, docs.count()) // group_rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = list(batches)
        if not own:
            return
        rows, pieces = pd.concat(own), []
        for doc, source, same, size in zip(*(rows[c].astype(object).where(rows[c].notna(), None) for c in rows)):
            for piece, start in enumerate(range(0, size, capacity)):
                pieces.append((doc, source, same, piece, start, min(capacity, size - start)))
        first = TaskContext.get().partitionId() << 32
        placed = best_fit([(p[5], p[1], p[2]) for p in pieces], capacity)
        yield pd.DataFrame([(p[0], p[3], p[4], p[5], first + b, at) for p, (b, at) in zip(pieces, placed)],
                           columns=[field.split()[0] for field in PACKED.split(", ")]).astype({"doc_id": "Int64"})

    order = ["doc_id", "size", "source", "cluster"]
    return items.repartition(groups, *order).sortWithinPartitions(*order).mapInPandas(run, PACKED)
