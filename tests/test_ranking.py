"""Distributed ranks and running totals equal their single-partition definitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from grantscope.operators.ranking import top_k, with_rank, with_running_totals


def test_rank_over_many_partitions(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 20), rnd.choice(["a", "b", None])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, score long, tag string").repartition(13)
    order = [F.col("score").desc(), F.col("tag").asc_nulls_last(), F.col("id").asc()]
    got = [(r["rank"], r["id"]) for r in with_rank(df, order).orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[2] is None, r[2] or "", r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_running_totals(spark):
    rows = [(i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, n long").repartition(9)
    got = with_running_totals(df, [F.col("id").asc()], {"cum": "n"}).orderBy("id").collect()
    total = 0
    for r in got:
        total += r["n"]
        assert r["cum"] == total


def test_top_k_ties_and_short_input(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "k string, n long")
    got = [(r["rank"], r["k"]) for r in top_k(df, [F.col("n").desc(), F.col("k").asc()], 5).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]
