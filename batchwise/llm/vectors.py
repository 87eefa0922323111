"""Near-duplicate vectors by lattice hashing.

Vectors are projected at random to a few times eight dimensions, and each part of eight is decoded to the
nearest point of the E8 lattice, the densest packing there. Close vectors mostly share such a cell or lie in
neighbouring ones; each vector enters its own cell and the nearest neighbour cell, in several tables
with different projections. Cosines are computed for the pairs that meet.

The more vectors there are, the more parts name a cell. Cells then stay small, so that the vectors with which one is
compared hardly grow with the table; more tables make up for the close pairs that a smaller cell parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.tiles import each_tile, in_tiles, shared_tiles
from batchwise.operators.graph import connected_components
from batchwise.sources.filesystem import materialize

CELLS = 2  # a vector's own cell and the nearest neighbour, in each table
SCALE = 3.2
TABLES = {2: 8, 3: 14, 4: 27, 5: 50, 6: 96, 7: 180}  # by parts; cosine 0.93 then finds 99 % of pairs
#: Of unrelated vectors, one in 160 meets another one in a table of two parts, and one in 11 of these with each part more.
MEET, FEWER = 1 / 160, 11


def parts_for(vectors: int) -> int:
    """The parts of a cell's name with which a vector meets at most every other time one of ``vectors`` unrelated ones."""
    return next((n for n in TABLES if vectors * MEET / FEWER ** (n - 2) <= 0.5), max(TABLES))


@lru_cache(maxsize=8)
def _projections(width: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each table, eight random directions for each part, and an offset of the lattice."""
    draw = np.random.default_rng(8)
    return draw.normal(size=(TABLES[parts], width, 8 * parts)) / SCALE, draw.uniform(0, 2, size=(TABLES[parts], 8 * parts))


def nearest_e8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The E8 lattice points nearest to ``points`` (n, 8), times two so that they are whole numbers, and
    the distances. E8 is the integer points with an even sum, and the same shifted by one half."""
    best, least = None, None
    for shift in (0.0, 0.5):
        moved = points - shift
        near = np.rint(moved)
        off = moved - near
        odd = near.sum(axis=1) % 2 != 0
        worst = np.abs(off).argmax(axis=1)  # rounding this one the other way costs least
        rows = np.flatnonzero(odd)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
        distance = ((moved - near) ** 2).sum(axis=1)
        point = (2 * (near + shift)).astype(np.int64)
        if best is None:
            best, least = point, distance
        else:
            closer = distance < least
            best, least = np.where(closer[:, None], point, best), np.minimum(distance, least)
    return best, np.sqrt(least)


def lattice_cells(unit: np.ndarray, parts: int) -> np.ndarray:
    """Numbers of the cells that unit vectors (n, width) enter: (n, tables, CELLS).

    The neighbour cell is found by decoding once more from a little beyond the point, away from its own
    cell's centre, in the part where the point lies furthest out.
    """
    directions, offsets = _projections(unit.shape[1], parts)
    rows, out = np.arange(len(unit)), np.empty((len(unit), len(offsets), CELLS), np.int64)
    for table, offset in enumerate(offsets):
        at = ((unit[:, :, None] * directions[table]).sum(axis=1) + offset).reshape(-1, 8)
        own, distance = nearest_e8(at)
        own, furthest = own.reshape(-1, parts, 8), distance.reshape(-1, parts).argmax(axis=1)
        at, distance = at.reshape(-1, parts, 8)[rows, furthest], distance.reshape(-1, parts)[rows, furthest]
        other = own.copy()
        other[rows, furthest] = nearest_e8(at + 0.6 * (at - own[rows, furthest] / 2) / np.maximum(distance, 1e-9)[:, None])[0]
        out[:, table, 0], out[:, table, 1] = (_number(table, cell.reshape(len(unit), -1)) for cell in (own, other))
    return out


def _number(table: int, cells: np.ndarray) -> np.ndarray:
    total = np.full(len(cells), table + 1, np.uint64)
    for column in cells.T:
        total = (total ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def _enter_cells(vectors: pd.Series, parts: int, at_once: int = 512) -> pd.Series:
    """The cells of each vector; null for vectors that are null, zero, or hold anything but finite numbers."""
    out: list = [None] * len(vectors)
    widths: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, vector in enumerate(vectors):
        values = None if vector is None else np.array([np.nan if v is None else v for v in vector], float)
        if values is not None and len(values) and np.isfinite(values).all() and (length := np.linalg.norm(values)) > 0:
            widths.setdefault(len(values), []).append((i, values / length))
    for rows in widths.values():
        for start in range(0, len(rows), at_once):
            some = rows[start:start + at_once]
            for (i, _), cells in zip(some, lattice_cells(np.stack([unit for _, unit in some]), parts)):
                out[i] = cells.reshape(-1)
    return pd.Series(out)


def _meet_first_here(cells: np.ndarray, key: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether ``key`` is the first cell, in the order of the tables, that the rows ``one`` and ``other`` share."""
    first = np.full(len(one), np.iinfo(np.int64).max)
    open_ = np.ones(len(one), bool)
    for table in range(cells.shape[1] // CELLS):
        shared = np.full(len(one), np.iinfo(np.int64).max)
        for a in range(CELLS):
            for b in range(CELLS):
                mine = cells[one, table * CELLS + a]
                same = mine == cells[other, table * CELLS + b]
                shared[same] = np.minimum(shared[same], mine[same])
        found = open_ & (shared != np.iinfo(np.int64).max)
        first[found] = shared[found]
        open_ &= ~found
        if not open_.any():
            break
    return first == key


def _linked_in_tile(tile: pa.Table, cosine: float, block: int = 512) -> pa.RecordBatch | None:
    """(id, links, root) for the linked rows of a tile: the vectors newly linked to, copies counted,
    and a row to which the tile's links lead."""
    key = tile.column("key")[0].as_py()
    across = tile.column("low")[0].as_py() != tile.column("high")[0].as_py()
    ids, parts, copies, labels = (np.asarray(tile.column(c)) for c in ("id", "part", "copies", "label"))
    lists = tile.column("embedding").to_pylist()
    unit = np.array([v if len(v) == len(lists[0]) else [0.0] * len(lists[0]) for v in lists], float)
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    cells = np.array(tile.column("cells").to_pylist(), np.int64)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    pairs = []
    for start in range(0, len(ids), block):
        close = unit[start:start + block] @ unit[start:].T >= cosine
        one, other = np.nonzero(np.triu(close, 1))
        one, other = one + start, other + start
        fits = (labels[one] == labels[other]) & (ids[one] != ids[other])
        if across:
            fits &= parts[one] != parts[other]
        one, other = one[fits], other[fits]
        new = _meet_first_here(cells, key, one, other)
        np.add.at(links, one[new], copies[other[new]])
        np.add.at(links, other[new], copies[one[new]])
        # one pair for each row is enough to join what hangs together
        later, at = np.unique(other, return_index=True)
        pairs.append((one[at], later))
        earlier, at = np.unique(one, return_index=True)
        pairs.append((earlier, other[at]))
    touched = np.flatnonzero(np.bincount(np.concatenate([np.concatenate(p) for p in pairs]), minlength=len(ids)))
    if not len(touched):
        return None
    moving = True
    while moving:
        before = root.copy()
        for one, other in pairs:
            low = np.minimum(root[one], root[other])
            np.minimum.at(root, one, low)
            np.minimum.at(root, other, low)
        moving = bool((root != before).any())
    return pa.record_batch([pa.array(ids[touched]), pa.array(links[touched]), pa.array(ids[root[touched]])],
                           ["id", "links", "root"])


def near_duplicate_vectors(vectors: DataFrame, *, cosine: float = 0.93, tile_rows: int = 4_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked when their labels are equal and not null and their cosine, in double precision,
    is at least ``cosine``. n_links counts the vectors linked directly, component_id is the smallest vec_id
    that links lead to, and kept marks it. Null and zero vectors, and those with null or non-finite
    components, link with nothing; nor do rows without a vec_id. Equal vectors are compared once and
    counted as often as they occur. The search finds nearly all links, not provably all; a link it reports
    is always one.
    """
    spark = vectors.sparkSession
    named = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
    parts = parts_for(named.groupBy("label").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0])

    def enter(rows: pd.Series) -> pd.Series:
        return _enter_cells(rows, parts)

    cells = F.pandas_udf(enter, "array<bigint>")("embedding")
    equal = named.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    apart = F.transform(cells, lambda cell: F.xxhash64(cell, F.col("label")))  # labels never share a cell
    equal, _ = materialize(equal.withColumn("cells", apart).where("cells IS NOT NULL"), "vectors")
    tiles = shared_tiles(equal.select(F.explode("cells").alias("key"), "id").distinct(), tile_rows).join(equal, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in each_tile(batches):
            if found := _linked_in_tile(tile, cosine):
                yield found

    found, _ = materialize(in_tiles(tiles, "id").mapInArrow(run, "id bigint, links bigint, root bigint"), "vector-links")
    groups = connected_components(spark, found.where("id <> root").select("id", "root").distinct(), "id", "root")
    members = (equal.select("label", "embedding", "id", "copies")
               .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(groups.select(F.col("handle").alias("id"), F.col("component").alias("grp")), "id", "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("grp", "id").alias("grp")))
    out = vectors.select("vec_id", "label", "embedding").join(members, ["label", "embedding"], "left")
    alone = F.col("vec_id").isNull() | F.col("grp").isNull()
    return (out.withColumn("component_id", F.when(alone, F.col("vec_id")).otherwise(F.col("grp")))
            .select("vec_id", F.when(alone, F.lit(0)).otherwise(F.col("links")).cast("long").alias("n_links"),
                    "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")))
