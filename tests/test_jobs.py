"""Whole jobs on the smallest tables: output layouts, failure modes and reruns."""

from __future__ import annotations

import os

import pytest

from batchwise.plans import jobs
from batchwise.sources import sequence


@pytest.fixture(scope="module")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def part_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def read_parts(folder):
    lines = []
    for name in part_files(folder):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as handle:
            lines.append(handle.read().split("\n")[:-1])
    return lines


def test_word_count_job_refuses_existing_output_and_overwrite_replaces(spark, sf0001, scratch):
    out = f"{scratch}/wc"
    first = sorted(map(tuple, jobs.word_count_job(spark, sf0001, out).collect()))
    with pytest.raises(Exception):
        jobs.word_count_job(spark, sf0001, out)
    again = sorted(map(tuple, jobs.word_count_overwrite_job(spark, sf0001, out).collect()))
    twice = sorted(map(tuple, jobs.word_count_overwrite_job(spark, sf0001, out).collect()))
    assert first == again == twice


def test_sharded_jobs_write_sorted_shards(spark, sf0001, scratch):
    out = f"{scratch}/sharded"
    jobs.word_count_sharded_job(spark, sf0001, out, shards=3)
    shards = read_parts(out)
    assert len(shards) == 3
    owner = {}
    for index, lines in enumerate(shards):
        keys = [line.rsplit("\t", 1)[0] for line in lines]
        assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
        for key in keys:
            assert owner.setdefault(key, index) == index


def test_salted_job_layout_and_merge(spark, sf0001, scratch):
    salted = f"{scratch}/salted"
    rows = jobs.skew_salted_count_job(spark, sf0001, salted, buckets=4)
    assert len(part_files(salted)) == 4
    first_line = next(line for lines in read_parts(salted) for line in lines)
    assert "\x01" in first_line and "\t" in first_line
    assert {r.salt for r in rows.collect()} <= {0, 1, 2, 3}
    merged = jobs.skew_merge_count_job(spark, sf0001, f"{scratch}/merged", salted_path=salted)
    plain = jobs.word_count_job(spark, sf0001, f"{scratch}/plain")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, plain.collect()))


def test_index_jobs_round_trip_text_and_sequence_files(spark, sf0001, scratch):
    counts = f"{scratch}/tc"
    tf = jobs.index_term_count_job(spark, sf0001, counts)
    assert len(part_files(counts)) == 3
    built = jobs.index_build_job(spark, sf0001, f"{scratch}/index", term_counts_path=counts)
    seq = f"{scratch}/tc-seq"
    tf_seq = jobs.index_term_count_seqfile_job(spark, sf0001, seq)
    assert sequence.sequence_file_classes(spark, seq) == (sequence.TEXT, sequence.INT_WRITABLE)
    assert sorted(map(tuple, tf.collect())) == sorted(map(tuple, tf_seq.collect()))
    built_seq = jobs.index_build_seqfile_job(spark, sf0001, f"{scratch}/index-seq", term_counts_path=seq)
    assert sorted(built.collect()) == sorted(built_seq.collect())
    arrow_lines = [line for lines in read_parts(f"{scratch}/index-seq") for line in lines]
    assert all("-->" in line for line in arrow_lines if line.count("\t") > 1)


def test_traffic_job_regions_sorted_and_fail_mode(spark, sf0001, scratch):
    out = f"{scratch}/regions"
    rejects = f"{scratch}/rejects"
    rows = jobs.traffic_by_region_job(spark, sf0001, out, on_invalid="quarantine", rejects_out=rejects)
    folders = sorted(d for d in os.listdir(out) if d.startswith("region_id="))
    assert folders == [f"region_id={i}" for i in range(10)]
    for folder in folders:
        lines = [line for lines in read_parts(f"{out}/{folder}") for line in lines]
        phones = [line.split("\t", 1)[0] for line in lines]
        assert phones == sorted(phones, key=lambda p: p.encode("utf-8"))
        assert all("\tupFlow=" in line and ", amountFlow=" in line for line in lines)
    assert rows.count() == sum(len(l) for f in folders for l in read_parts(f"{out}/{f}"))
    assert spark.read.parquet(rejects).count() > 0
    with pytest.raises(Exception, match="invalid traffic line"):
        jobs.traffic_by_region_job(spark, sf0001, f"{scratch}/strict")


def test_page_jobs(spark, sf0001, scratch):
    top = jobs.top_pages_job(spark, sf0001, f"{scratch}/top", n=5, on_invalid="quarantine")
    assert len(part_files(f"{scratch}/top")) == 1
    assert [(r.page, r.n) for r in top.collect()] == sorted(
        [(r.page, r.n) for r in top.collect()], key=lambda t: (-t[1], t[0].encode("utf-8")))
    counts = f"{scratch}/counts"
    jobs.page_count_job(spark, sf0001, counts, on_invalid="quarantine")
    assert len(part_files(counts)) == 3
    ranked = jobs.page_rank_job(spark, sf0001, f"{scratch}/rank", counts_path=counts)
    (lines,) = read_parts(f"{scratch}/rank")
    assert lines == [f"page={r.page}, count={r.n}" for r in ranked.collect()]
    with pytest.raises(Exception, match="invalid request line"):
        jobs.top_pages_job(spark, sf0001, f"{scratch}/strict")


@pytest.mark.parametrize("job", [jobs.order_top_lines_job, jobs.order_grouped_top_lines_job])
def test_order_jobs_write_two_order_keyed_shards(spark, sf0001, scratch, job):
    out = f"{scratch}/orders"
    rows = job(spark, sf0001, out)
    shards = read_parts(out)
    assert len(shards) == 2
    owner = {}
    for index, lines in enumerate(shards):
        for line in lines:
            assert line.startswith("orderId=") and ", amountfree=" in line
            owner.setdefault(line.split(",", 1)[0], set()).add(index)
    assert all(len(v) == 1 for v in owner.values())
    assert sum(len(lines) for lines in shards) == rows.count()


def test_friend_jobs_text_layout(spark, sf0001, scratch):
    pairs = jobs.friend_pairs_job(spark, sf0001, f"{scratch}/pairs")
    lines = sorted(line for lines in read_parts(f"{scratch}/pairs") for line in lines)
    assert lines == sorted(f"{r.a}-{r.b}\t{r.friend}" for r in pairs.collect())
    common = jobs.common_friends_job(spark, sf0001, f"{scratch}/common")
    lines = sorted(line for lines in read_parts(f"{scratch}/common") for line in lines)
    assert lines == sorted(f"{r.a}-{r.b}\t{','.join(r.friends)}" for r in common.collect())


def test_grouped_order_job_orders_each_shard(spark, sf0001, scratch):
    from decimal import Decimal

    out = f"{scratch}/grouped"
    jobs.order_grouped_top_lines_job(spark, sf0001, out)
    for lines in read_parts(out):
        keys = []
        for line in lines:
            fields = dict(part.split("=", 1) for part in line.split(", ") if "=" in part)
            keys.append((int(fields["orderId"]), -Decimal(fields["amountfree"])))
        assert keys == sorted(keys)
