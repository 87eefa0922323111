"""Invalid lines fail a load by default, and none is lost in quarantine mode."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchwise.operators.labels import apply_categories
from batchwise.plans import jobs, pages, traffic


@pytest.mark.parametrize("load, table", [(traffic.load_traffic_log, "flow_lines"),
                                         (pages.load_request_log, "page_requests")])
def test_rows_and_stored_rejects_are_all_lines(spark, data_dir, scratch, load, table):
    tables = os.path.join(data_dir, "sf0.001")
    rows = load(spark, tables, on_invalid="quarantine", rejects_out=f"{scratch}/rejects")
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.count() > 0
    assert rows.count() + rejects.count() == spark.read.parquet(f"{tables}/{table}.parquet").count()
    with pytest.raises(Exception, match="invalid"):
        load(spark, tables).collect()


def test_region_without_phones_gets_an_empty_folder(spark, scratch):
    good = "1\t13500000000\ta\tb\tc\td\t1\t1\t5\t7\t200"
    spark.createDataFrame([("f", 1, good)], "file string, line_no long, line string").write.parquet(
        f"{scratch}/flow_lines.parquet")
    spark.createDataFrame([("135", 0, "x")], "prefix string, region_id int, region_name string").write.parquet(
        f"{scratch}/region_prefixes.parquet")
    rows = jobs.traffic_by_region_job(spark, scratch, f"{scratch}/out").collect()
    assert [tuple(r) for r in rows] == [(0, "13500000000", 5, 7, 12)]
    assert len([d for d in os.listdir(f"{scratch}/out") if d.startswith("region_id=")]) == 10


def test_hot_host_of_the_category_join_is_split(spark, scratch):
    """One host holds most of the open records; the join must spread it over several tasks."""
    ids = spark.range(0, 200_000, 1, 8)
    host = F.when(F.col("id") % 4 > 0, F.lit("hot.example")).otherwise(F.concat(F.lit("h"), F.col("id") % 999))
    ids.select(host.alias("host"), F.lit(None).cast("string").alias("category"),
               F.sha2(F.col("id").cast("string"), 256).alias("filler")).write.parquet(f"{scratch}/records")
    for key in ("host_key", "site_key"):
        spark.createDataFrame([("hot.example", "news")], f"{key} string, {key}_category string").write.parquet(
            f"{scratch}/{key}")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512k"}
    before = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        filled = apply_categories(spark.read.parquet(f"{scratch}/records"), spark.read.parquet(f"{scratch}/host_key"),
                                  spark.read.parquet(f"{scratch}/site_key"))
        assert sum(r.category == "news" for r in filled.collect()) == 150_000
        assert "skew=true" in filled._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
