"""The as-of join against a loop over all pairs, with one key that fills most tasks."""

from __future__ import annotations

import datetime as dt
import random

from cinefm.operators.asof import latest_before


def test_latest_before(spark):
    draw, start = random.Random(4), dt.datetime(2019, 1, 1)
    names = ["guest"] * 20 + ["a", "b", "A", " a", None]
    time = lambda: None if draw.random() < 0.02 else start + dt.timedelta(seconds=draw.randrange(200))
    shown = [(i, draw.choice(names), draw.randrange(2), time()) for i in range(150)]
    rated = [(i, draw.choice(names), draw.randrange(2), time()) for i in range(400)] + [(1000, "never", 1, start), (1001, "guest", 1, start - dt.timedelta(1))]
    # With as many ranges as this, the busy name's rows lie in many of them.
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = latest_before(spark.createDataFrame(rated, "event bigint, name string, movie int, ts timestamp_ntz").repartition(5),
                            spark.createDataFrame(shown, "request bigint, name string, movie int, ts timestamp_ntz").repartition(3),
                            ["name", "movie"], "ts", "request").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    expected = {}
    for event, name, movie, ts in rated:
        found = [(t, r) for r, n, m, t in shown if None not in (ts, t, name) and n == name and m == movie and t <= ts]
        expected[event] = max(found)[1] if found else None
    assert {r.event: r.found and r.found.request for r in got} == expected and len(got) == len(rated)
