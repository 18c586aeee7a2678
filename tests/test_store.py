"""The model store, flat layout, schema-checked reads and the append-only rating log."""

from __future__ import annotations

import os

import pytest
from cinefm.sources.rating_log import append_ratings, read_log
from cinefm.sources.tables import MOVIES, RATINGS, SchemaMismatch, read_collection

MODEL = [(-1, 2.5, [0.0, 0.0]), (0, 0.1, [0.2, 0.3]), (2, -0.4, [0.5, -0.6])]


def _model(spark, rows=MODEL):
    return spark.createDataFrame(rows, "feature_id bigint, w double, v array<double>")


def test_read_collection_layouts(spark, scratch):
    row = (1, "Up", "Drama", "D", "A1", "A2", "US", 7.5, " 3 7 ", "1 1")
    as_strings = os.path.join(scratch, "strings")
    spark.createDataFrame([row], MOVIES).write.parquet(as_strings)
    got = read_collection(spark, as_strings).first()
    assert tuple(got) == row
    as_arrays = os.path.join(scratch, "arrays")
    spark.createDataFrame([row[:8] + ([3, 7], [1.0, 1.0])],
                          ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MOVIES.fields[:8])
                          + ", pos array<bigint>, val array<double>").write.parquet(as_arrays)
    got = read_collection(spark, as_arrays).first()
    assert got["pos"] == "3 7" and got["val"] == "1.0 1.0"
    missing = os.path.join(scratch, "missing")
    spark.createDataFrame([row[:9]], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MOVIES.fields[:9])) \
        .write.parquet(missing)
    with pytest.raises(SchemaMismatch):
        read_collection(spark, missing)
    wrong = os.path.join(scratch, "wrong")
    spark.createDataFrame([row[:7] + ("7.5",) + row[8:]],
                          MOVIES.simpleString().replace("imdb_score:double", "imdb_score:string")).write.parquet(wrong)
    with pytest.raises(SchemaMismatch):
        read_collection(spark, wrong)


def test_append_is_idempotent_per_batch(spark, scratch):
    import datetime as dt
    base = spark.createDataFrame([(1, 7, 3, 4.0, dt.datetime(2019, 1, 1)), (1, 7, 3, 4.0, dt.datetime(2019, 1, 1))],
                                 RATINGS)
    batch = spark.createDataFrame([(2, 7, 3, 5.0, dt.datetime(2019, 4, 14))], RATINGS)
    assert append_ratings(batch, scratch, "day1") is True
    assert append_ratings(batch, scratch, "day1") is False
    log = read_log(spark, scratch, base).collect()
    assert sorted(r["event_id"] for r in log) == [1, 1, 2]
