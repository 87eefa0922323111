"""Jobs on text files that the tests write themselves. All lines are made up."""

from __future__ import annotations

import pytest

from batchwise.plans import folders


def line(phone, up, down):
    return "\t".join(["1772323200000 ", phone, "MAC:C", "10.0.0.1", "h", "c", "1", "1", str(up), str(down), "200"])


def put(folder, name, content):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(content.encode())
    return str(folder)


def test_every_line_of_a_traffic_log_is_accounted_for(spark, tmp_path):
    logs = tmp_path / "logs"
    put(logs, "a b+1.log", f"{line('135', 10, 1)}\r\n{line('135', 5, 0)}\t\t\r{line('', 1, 1)}\n\nbad\n")
    put(logs, "none.log", f"{line('136', '1e3', 1)}\n")
    rejects = str(tmp_path / "rejects")
    got = folders.traffic_folder_job(spark, str(logs), "quarantine", rejects)
    assert sorted(map(tuple, got.collect())) == [("a b+1.log", 5, 2, 2, 16, 2, 18), ("none.log", 1, 1, 0, 0, 0, 0)]
    assert sorted(map(tuple, spark.read.parquet(rejects).collect())) == [
        ("a b+1.log", ""), ("a b+1.log", "bad"), ("none.log", line("136", "1e3", 1))]
    with pytest.raises(Exception, match="invalid traffic line"):
        folders.traffic_folder_job(spark, str(logs)).collect()


def test_reports_from_four_folders(spark, tmp_path):
    traffic = put(tmp_path / "t", "x", f"{line('135', 10, 1)}\n{line('135', 1, 1)}\r\nbad\n")
    requests = put(tmp_path / "p", "x", "2026/03/01 a.example/x\n2026/03/02 a.example/x \r\n2026/03/02\n")
    corpus = put(tmp_path / "w", "x", "b a b\n\n")
    lists = put(tmp_path / "f", "x", "ann:cy,dee\nbob:dee,cy\nbob:cy\neve:\nnobody\n")
    rejects, out = str(tmp_path / "rejects"), str(tmp_path / "out")
    got = folders.landing_folder_job(spark, traffic, requests, corpus, lists, out, "quarantine", rejects)
    assert sorted(map(tuple, got.collect())) == [
        ("friends", "ann,bob", 2), ("pages", "a.example/x", 2), ("traffic", "135", 13),
        ("words", "", 1), ("words", "a", 1), ("words", "b", 2)]
    assert sorted(map(tuple, spark.read.parquet(rejects).collect())) == [
        ("friends", "nobody"), ("pages", "2026/03/02"), ("traffic", "bad")]
    with pytest.raises(Exception, match="invalid|without a colon"):
        folders.landing_folder_job(spark, traffic, requests, corpus, lists)
