"""Balanced shards that keep linked documents together, by label propagation.

Documents start in the shard that their id draws. In every round, documents with links ask to move to
the shard where most of their neighbours are, and each shard admits as many as its quota allows.
Neighbours here are documents with the same text: all of them see the same neighbourhood, so the
rounds work on (text, shard, number of documents) rows, of which even a text that fills a third of the
corpus has no more than there are shards. At the end, documents are numbered in the order of their
shards and the numbers are cut evenly, which makes the shard sizes exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwise.sources.filesystem import materialize

_PARTS = 1 << 20


def propagate(state: DataFrame, loads: dict[int, int], capacity: float, attempt: int = 0) -> DataFrame:
    """One round over (text_key, shard, n): documents follow the majority of their text.

    Where several shards hold equally many, each text draws one of them, anew in every ``attempt``, so that no shard is
    asked by all and a text that was refused gets another chance.

    ``loads`` has the documents in each shard, linked or not. A shard admits movers up to ``capacity``,
    counting the places that its own leavers free. Where more ask, the same share of every text's movers
    is admitted; fractions are rounded by a draw that is equal for a whole text, so small groups move whole.
    """
    lot = F.xxhash64(F.lit(attempt), "text_key", "shard").alias("lot")
    best = state.groupBy("text_key").agg(F.max(F.struct("n", lot, "shard")).alias("top")).select(
        "text_key", F.col("top.shard").alias("target"))
    asking = state.join(best, "text_key")
    moves = F.col("shard") != F.col("target")
    flows = asking.where(moves).groupBy("shard", "target").agg(F.sum("n").alias("n")).collect()
    share = F.lit(0.0)
    for shard, load in loads.items():
        wanted = sum(f["n"] for f in flows if f["target"] == shard)
        leaving = sum(f["n"] for f in flows if f["shard"] == shard)
        admitted = min(1.0, max(0.0, capacity - load + leaving) / wanted) if wanted else 0.0
        share = F.when(F.col("target") == shard, F.lit(admitted)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit(-1 - attempt), "text_key"), F.lit(_PARTS)) / _PARTS
    moved = F.when(moves, F.least("n", F.floor(F.col("n") * share + draw))).otherwise(F.col("n"))
    parts = F.array(F.struct(F.col("target").alias("shard"), moved.alias("n")),
                    F.struct(F.col("shard").alias("shard"), (F.col("n") - moved).alias("n")))
    return (asking.select("text_key", F.inline(parts)).where("n > 0")
            .groupBy("text_key", "shard").agg(F.sum("n").alias("n")))


def balanced_shards(docs: DataFrame, *, shards: int = 24, rounds: int = 4, slack: float = 0.02,
                    bucket_rows: int = 4_000, max_buckets: int = 100_000) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs``.

    The numbers of rows per shard differ by one at most (law ``rows``); slot numbers the rows of a shard
    from 0. size is the text's UTF-8 bytes plus 8. A null text has none, counts as equal to an empty one
    and has check sum 0. grown_shard is null: with another number of shards most rows would move.
    Texts with more rows than fit a shard are spread over as many shards as they need.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows, _ = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).alias("text_key")), "shard-rows")
    total = rows.count()
    drawn = F.pmod(F.xxhash64(F.lit("shard"), F.coalesce("doc_id", F.lit(-1))), F.lit(shards)).cast("int")
    rows = rows.withColumn("drawn", drawn)
    by_text = rows.groupBy("text_key", F.col("drawn").alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    linked = by_text.groupBy("text_key").agg(F.sum("n").alias("rows")).where("rows > 1").select("text_key")
    state, _ = materialize(by_text.join(linked, "text_key"), "shard-state")
    single = {r["drawn"]: r["count"] for r in rows.groupBy("drawn").count().collect()}
    for r in state.groupBy("shard").agg(F.sum("n").alias("n")).collect():
        single[r["shard"]] -= r["n"]
    for attempt in range(rounds):
        loads = {s: single.get(s, 0) for s in range(shards)}
        for r in state.groupBy("shard").agg(F.sum("n").alias("n")).collect():
            loads[r["shard"]] += r["n"]
        state, _ = materialize(propagate(state, loads, (1 + slack) * total / shards, attempt), "shard-state")
    return _cut_evenly(_follow(rows, state), total, shards, bucket_rows, max_buckets)


def _follow(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Give every document a shard of its text's plan, in the planned proportions."""
    plans = state.groupBy("text_key").agg(F.sum("n").alias("copies"), F.sort_array(
        F.collect_list(F.struct("n", "shard")), asc=False).alias("plan"))  # one entry per shard at most
    point = F.pmod(F.xxhash64(F.lit("plan"), "doc_id", "size"), F.lit(_PARTS)) / _PARTS * F.col("copies")
    chosen = F.aggregate("plan", F.struct(F.lit(0).cast("long").alias("upto"), F.lit(None).cast("int").alias("shard")), lambda a, x: F.struct(
        (a["upto"] + x["n"]).alias("upto"),
        F.when(a["shard"].isNull() & (F.col("point") < a["upto"] + x["n"]), x["shard"]).otherwise(a["shard"]).alias("shard")))
    return (rows.join(plans, "text_key", "left").withColumn("point", point)
            .withColumn("planned", F.coalesce(F.when(F.col("plan").isNotNull(), chosen["shard"]), "drawn"))
            .select("doc_id", "size", "text_crc32", "text_key", "planned", F.coalesce("copies", F.lit(1)).alias("copies")))


def _cut_evenly(rows: DataFrame, total: int, shards: int, bucket_rows: int, max_buckets: int) -> DataFrame:
    """Number the rows in the order of their planned shards, equal texts side by side, and cut evenly.

    Texts without a copy lie at both ends of each planned shard, where the cuts fall.

    Buckets are numbered apart and then shifted by the rows before them. A text with more copies than a
    bucket should have gets further buckets of its own.
    """
    buckets = max(1, min(total // bucket_rows, max_buckets) // shards)
    limit = max(bucket_rows, total // max_buckets)
    apart = F.when(F.col("copies") > limit, 1 + F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("copies") / limit)))
    key = ["planned", "zone", "bucket", "apart"]
    zone = F.when(F.col("copies") > 1, 1).otherwise(2 * F.pmod(F.hash("text_key"), F.lit(2)))
    rows, _ = materialize(rows.withColumn("zone", zone).withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(buckets)))
                          .withColumn("apart", F.coalesce(apart, F.lit(0))), "shard-plan")
    before = F.sum("rows").over(Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).select(*key, F.coalesce(before, F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy(*key).orderBy("text_key", "doc_id"))
    number = F.col("offset") + inside - 1
    return (rows.join(offsets, key).withColumn("number", number)
            .withColumn("shard", F.expr(f"number * {shards} div {max(1, total)}").cast("int"))
            .withColumn("slot", F.col("number") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
