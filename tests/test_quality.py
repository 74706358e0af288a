"""Quality reports and the one-row combiner against brute force on small built tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from fieldlens.operators.frames import side_by_side


def test_side_by_side_keeps_each_value(spark):
    a = spark.range(5).agg(F.count(F.lit(1)).alias("n"))
    b = spark.range(5).agg(F.sum("id").alias("total"), F.max("id").alias("top"))
    row = side_by_side(a, b).collect()
    assert len(row) == 1 and (row[0].n, row[0].total, row[0].top) == (5, 10, 4)
