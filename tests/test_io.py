"""Readers and writers: exact round trips through text, shards, region folders and
SequenceFiles, using files written here."""

from __future__ import annotations

import gzip
import os
import zlib

import pytest
from pyspark.sql import functions as F

from batchwise.functions.records import key_value_line, labelled_line
from batchwise.sinks import text as sinks
from batchwise.sources import sequence
from batchwise.sources import text as readers


def write_file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_read_lines_skips_hidden_files_and_keeps_everything_else(spark, scratch):
    folder = f"{scratch}/in"
    write_file(folder, "a.txt", "x\n\n  y \nx\n")
    write_file(folder, "b.txt", "tab\there\ncr\rinside\n")
    write_file(folder, "_SUCCESS", "skip\n")
    write_file(folder, ".hidden", "skip\n")
    got = sorted(r.line for r in readers.read_lines(spark, folder).collect())
    assert got == sorted(["x", "", "  y ", "x", "tab\there", "cr\rinside"])


def test_read_documents_keeps_odd_file_names(spark, scratch):
    folder = f"{scratch}/docs"
    names = ["a b+c.txt", "100%.txt", "报告 一.md", "e-mail%20x.txt", "c++"]
    for name in names:
        write_file(folder, name, f"first {name}\nsecond\n")
    got = sorted((r.doc, r.line) for r in readers.read_documents(spark, folder).collect())
    assert got == sorted([(n, f"first {n}") for n in names] + [(n, "second") for n in names])


@pytest.fixture()
def many_files(spark, scratch):
    """A folder of 200 small files and a larger one, read while Spark deals out one file to a task."""
    folder = f"{scratch}/many"
    for i in range(200):
        write_file(folder, f"{i}.txt", f"{i}\nlast")
    write_file(folder, "large.txt", "a longer line\n" * 20_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    yield folder
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_documents_reads_many_small_files_in_a_task(spark, many_files):
    got = readers.read_documents(spark, many_files)
    assert got.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism + 1
    want = [(f"{i}.txt", line) for i in range(200) for line in (str(i), "last")] + [("large.txt", "a longer line")] * 20_000
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_read_lines_reads_many_small_files_in_a_task(spark, many_files):
    write_file(many_files, "_hidden", "skip\n")
    got = readers.read_lines(spark, many_files)
    assert got.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism + 1
    want = [line for i in range(200) for line in (str(i), "last")] + ["a longer line"] * 20_000
    assert sorted(r.line for r in got.collect()) == sorted(want)


def test_small_files_are_read_whole(spark, many_files):
    plan = readers.read_lines(spark, many_files)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan binaryFile" in plan


def test_a_folder_of_small_files_only_is_listed_once(spark, many_files):
    os.remove(f"{many_files}/large.txt")
    got = readers.read_lines(spark, many_files)
    assert "FileScan text" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.line for r in got.collect()) == sorted(line for i in range(200) for line in (str(i), "last"))


@pytest.mark.parametrize("line_sep", ["\n", None, "||", "é"])
def test_files_read_whole_give_the_lines_of_the_text_source(spark, many_files, line_sep):
    # Made up for the test: odd line ends, byte order marks and bytes that are not valid UTF-8.
    odd = [b"", b"\n", b"\n\n", b"a\n\n", b"\r", b"a\r\nb\rc\n\r", b"\xef\xbb\xbf", b"\xef\xbb\xbf\n", b"\xef\xbb\xbfx\n\xef\xbb\xbfy",
           b"\xff bad \x80\nok\n", b"\x00\n\xc2\x85z\xe2\x80\xa8q\n", "报告 é\n一".encode(), b"x|||y||"]
    for i, content in enumerate(odd):
        with open(f"{many_files}/odd {i}", "wb") as handle:
            handle.write(content)
    with gzip.open(f"{many_files}/packed.gz", "wb") as handle:
        handle.write(b"packed\nlines\n")
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    want = reader.text(many_files).select(readers.file_base_name().alias("doc"), F.col("value").alias("line"))
    got = readers.read_documents(spark, many_files, line_sep)
    assert "FileScan binaryFile" in got._jdf.queryExecution().executedPlan().toString()

    def rows(df):
        return sorted(map(tuple, df.select("doc", F.hex(F.col("line").cast("binary"))).collect()))

    assert rows(got) == rows(want)


def test_read_tagged_tables(spark, scratch):
    folder = f"{scratch}/join"
    # Made-up orders and accounts for the test.
    write_file(folder, "order.txt.1", "1,10\n2,\n1,10\n")
    write_file(folder, "order.txt.2", "1,10\n")
    write_file(folder, "user.txt", "10,ada,36,lin\n11,,,\n")
    got = sorted((tuple(r) for r in readers.read_tagged_tables(spark, folder).collect()), key=str)
    want = [("orders", 1, 10, None, None, None)] * 3 + [("orders", 2, None, None, None, None),
                                                        ("users", None, 10, "ada", 36, "lin"),
                                                        ("users", None, 11, None, None, None)]
    assert got == sorted(want, key=str)
    write_file(folder, "orders-bad", "1,2,3\n")
    with pytest.raises(Exception, match="malformed"):
        readers.read_tagged_tables(spark, folder).collect()


def test_key_values_round_trip(spark, scratch):
    rows = [("a b", 1), ('quote"d, comma', 2), ("tab\tkey", 3), ("null value", None), ("", 0)]
    df = spark.createDataFrame(rows, "key string, n long")
    sinks.write_key_values(df, f"{scratch}/kv", "key", "n")
    lines = sorted(r.line for r in readers.read_lines(spark, f"{scratch}/kv").collect())
    assert lines == sorted(["a b\t1", 'quote"d, comma\t2', "tab\tkey\t3", "null value", "\t0"])
    counted = df.where("n IS NOT NULL")
    sinks.write_key_values(counted, f"{scratch}/kv2", "key", "n")
    back = sorted(tuple(r) for r in readers.read_key_counts(spark, f"{scratch}/kv2").collect())
    assert back == sorted(tuple(r) for r in counted.collect())
    with pytest.raises(Exception):
        sinks.write_key_values(counted, f"{scratch}/kv2", "key", "n")


def test_read_key_counts_rejects_bad_lines(spark, scratch):
    write_file(f"{scratch}/bad1", "part-0", "no tab here\n")
    write_file(f"{scratch}/bad2", "part-0", "word\tx12\n")
    for folder in ("bad1", "bad2"):
        with pytest.raises(Exception):
            readers.read_key_counts(spark, f"{scratch}/{folder}").collect()


def test_labelled_layouts(spark):
    df = spark.createDataFrame([("135", 1, 2, 3, None)], "phone string, up long, down long, total long, x string")
    assert df.select(labelled_line("traffic_ranking")).first()[0] == \
        "phone=135, upFlow=1, downFlow=2, amountFlow=3"
    assert df.select(labelled_line("traffic_totals")).first()[0] == "135\tupFlow=1, downFlow=2, amountFlow=3"
    joined = spark.createDataFrame([(1, 2, None, None, "f")], "order_id long, user_id long, name string, age int, friend string")
    assert joined.select(labelled_line("joined_orders")).first()[0] == \
        "orderId=1, userId=2, userName=null, userAge=null, userFriends=f"
    with pytest.raises(ValueError):
        labelled_line("nope")


def test_write_sharded_exact_files_each_sorted(spark, scratch):
    rows = [(f"k{i:03d}", i) for i in range(100)]
    df = spark.createDataFrame(rows, "word string, n long").repartition(5)
    out = f"{scratch}/shards"
    sinks.write_sharded(df, out, "word", 3, line=key_value_line("word", "n"))
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(files) == 3
    seen = {}
    for name in files:
        with open(os.path.join(out, name), encoding="utf-8") as handle:
            keys = [line.split("\t")[0] for line in handle.read().splitlines()]
        assert keys == sorted(keys)
        for key in keys:
            assert seen.setdefault(key, name) == name
    assert len(seen) == 100
    few = f"{scratch}/few"
    sinks.write_sharded(df.limit(1), few, "word", 7, line=key_value_line("word", "n"))
    assert len([f for f in os.listdir(few) if f.startswith("part-")]) == 7


def test_few_shards_are_sorted_by_all_tasks(spark):
    """The tasks that write the files get runs of lines, not single rows."""
    df = spark.range(60_000).select(F.format_string("k%06d", F.col("id") * 7919 % 60_000).alias("value"))
    runs = sinks.sorted_runs(df, "value", 3, F.col("value")).orderBy("shard", "at").collect()
    assert len(runs) < 60 and {r.shard for r in runs} == {0, 1, 2}
    texts = [[zlib.decompress(r.lines).decode() for r in runs if r.shard == shard] for shard in range(3)]
    keys = ["\n".join(runs_of_one).split("\n") for runs_of_one in texts]
    assert all(k == sorted(k) for k in keys) and sorted(sum(keys, [])) == [f"k{i:06d}" for i in range(60_000)]


def test_write_by_region_sorted_per_region(spark, scratch):
    rows = [(i % 10, f"{(i * 7919) % 1000:04d}", i, i, 2 * i) for i in range(400)]
    df = spark.createDataFrame(rows, "region_id int, phone string, up long, down long, total long").repartition(6)
    out = f"{scratch}/regions"
    sinks.write_by_region(df, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("region_id="))
    assert folders == [f"region_id={i}" for i in range(10)]
    for folder in folders:
        part_files = sorted(f for f in os.listdir(f"{out}/{folder}") if f.endswith(".parquet"))
        phones = []
        for name in part_files:
            phones += [r.phone for r in spark.read.parquet(f"{out}/{folder}/{name}").collect()]
        assert phones == sorted(phones)
    back = spark.read.parquet(out).select("region_id", "phone", "up", "down", "total")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_sequence_file_round_trip_header_and_limits(spark, scratch):
    df = spark.createDataFrame([("a b", 1), ("tab\tx", 2147483647), ("", 3)], "key string, n long")
    out = f"{scratch}/seq"
    sequence.write_sequence_file(df, out)
    assert sequence.sequence_file_classes(spark, out) == (sequence.TEXT, sequence.INT_WRITABLE)
    assert sorted(tuple(r) for r in sequence.read_sequence_file(spark, out).collect()) == sorted(tuple(r) for r in df.collect())
    with pytest.raises(Exception):
        sequence.write_sequence_file(df, out)
    big = spark.createDataFrame([("a", 2147483648)], "key string, n long")
    with pytest.raises(Exception, match="32 bits"):
        sequence.write_sequence_file(big, f"{scratch}/big")


def test_replace_output(spark, scratch):
    out = f"{scratch}/result"
    first = spark.createDataFrame([("old", 1), ("gone", 2)], "word string, n long")
    second = spark.createDataFrame([("new", 5)], "word string, n long")
    sinks.write_key_values(first, out, "word", "n")
    with pytest.raises(Exception):
        sinks.write_key_values(second, out, "word", "n")
    assert sorted(tuple(r) for r in readers.read_key_counts(spark, out).collect()) == [("gone", 2), ("old", 1)]
    sinks.write_key_values(second, out, "word", "n", replace=True)
    assert [tuple(r) for r in readers.read_key_counts(spark, out).collect()] == [("new", 5)]


def test_text_writer_keeps_keys_verbatim(spark, scratch):
    df = spark.createDataFrame([(" lead", 1), ("trail ", 2)], "key string, n long")
    sinks.write_lines(df, f"{scratch}/raw", F.concat_ws("|", "key", "n"))
    assert sorted(r.line for r in readers.read_lines(spark, f"{scratch}/raw").collect()) == [" lead|1", "trail |2"]
