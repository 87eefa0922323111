"""A bad number fails the job even when its column is not read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchwise.operators.orders import parse_order_lines
from batchwise.sources.text import parse_key_counts


@pytest.mark.parametrize("line", ["word\tx12", "word"])
def test_key_counts(spark, line):
    lines = spark.createDataFrame([("good\t1",), (line,)], "line string")
    with pytest.raises(Exception, match="whole number"):
        parse_key_counts(lines).count()
    assert parse_key_counts(lines.where(F.col("line").startswith("good"))).count() == 1


@pytest.mark.parametrize("line", ["1,2,x,1.0,q", "1,2,x,1.0", "a,2,x,1.0,1", "1,2,x,1.0.0,1"])
def test_order_lines(spark, line):
    lines = spark.createDataFrame([("1,2,x, 1.50,3",), (line,)], "value string")
    with pytest.raises(Exception, match="valid numbers"):
        parse_order_lines(lines).select("product").count()
    assert parse_order_lines(lines.limit(1)).first().qty == 3
