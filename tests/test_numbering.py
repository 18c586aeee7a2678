"""Gap-free numbering and running totals over many range partitions, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinefm.operators.common import with_running_sums, with_sequence


def test_sequence_is_gap_free_and_ordered(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["b", "a", "c"]), rng.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "field string, token int, uid int").repartition(5)
    numbered = with_sequence(df, ["field", "token", "uid"], "n", start=10, partitions=7).collect()
    got = {r["uid"]: r["n"] for r in numbered}
    want = {uid: 10 + i for i, (_, _, uid) in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[2])))}
    assert got == want


def test_running_sums_match_prefix_sums(spark):
    rng = random.Random(9)
    rows = [(float(i) + rng.random() / 2, float(rng.randrange(3)), float(rng.randrange(2))) for i in range(2000)]
    df = spark.createDataFrame(rows, "k double, a double, b double").repartition(3)
    got = {r["k"]: (r["cum_a"], r["cum_b"]) for r in with_running_sums(df, "k", ["a", "b"], partitions=6).collect()}
    total_a = total_b = 0.0
    for k, a, b in sorted(rows):
        total_a += a
        total_b += b
        assert got[k] == (total_a, total_b)


def test_sequence_of_empty_input(spark):
    empty = spark.range(0).select(F.col("id").alias("x"))
    assert with_sequence(empty, ["x"], "n").count() == 0
