"""Results that must not depend on the cluster's size, on block sizes or on where a movie stands in the catalog."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from cinefm.operators import common, scoring, training
from cinefm.sources.commits import read_commits


MOVIE_PARTS, USER_PARTS = "movie_id bigint, phi double, s array<double>", "user_id bigint, base double, factors array<double>, seen array<bigint>"


def test_equal_movies_tie_exactly_without_broadcasts(spark):
    rng = np.random.default_rng(3)
    model = spark.createDataFrame([(f, float(rng.normal()), rng.normal(size=3).tolist()) for f in range(40)] + [(-1, 0.3, [0.0] * 3)],
                                  "feature_id bigint, w double, v array<double>").repartition(7)
    items = spark.createDataFrame([(m, [1, 9, 17, 25, 33, 39], [0.1, 0.7, 1.3, 1.0, 0.3, 0.9]) for m in range(60)],
                                  "movie_id bigint, pos array<bigint>, val array<double>").repartition(5)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = scoring.item_partial_scores(items, model).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(parts) == 60 and len({(r.phi, *r.s) for r in parts}) == 1


def test_resumed_run_keeps_its_shards(spark, scratch, monkeypatch):
    rng = np.random.default_rng(0)  # made-up examples of two features each
    rows = [(i, float(i % 5), [int(a), int(10 + b)], [1.0, 1.0]) for i, (a, b) in enumerate(rng.integers(0, 10, (60, 2)))]
    train = spark.createDataFrame(rows, "example_id bigint, label double, pos array<bigint>, val array<double>")
    whole = training.fit_fm(train, None, 20, rounds=2, epochs=1, checkpoint_dir=f"{scratch}/whole").model
    training.fit_fm(train, None, 20, rounds=2, epochs=1, checkpoint_dir=f"{scratch}/part", stop_after=1)
    monkeypatch.setattr(training, "MIN_SHARDS", 3)  # a new run would now have other shards
    resumed = training.fit_fm(train, None, 20, rounds=2, epochs=1, checkpoint_dir=f"{scratch}/part", resume=True).model
    assert [c["version"] for c in read_commits(spark, f"{scratch}/part", "shards")] == [8]
    a, b = ({r.feature_id: [r.w, *r.v] for r in m.collect()} for m in (whole, resumed))
    assert a.keys() == b.keys() and all(np.allclose(a[f], b[f], rtol=1e-9, atol=1e-12) for f in a)


def test_shards_step_side_by_side(monkeypatch):
    rng = np.random.default_rng(4)
    ids, n = np.arange(-1, 30), 900
    model = training.ShardModels(np.repeat(np.arange(9), 31), np.tile(ids, 9), rng.normal(size=279), rng.normal(size=(279, 3)), training.TrainConfig(k=3))
    steps, step = [], training.ShardModels.step
    monkeypatch.setattr(training.ShardModels, "step", lambda self, at, x, y: steps.append(len(y)) or step(self, at, x, y))
    pairs = [sorted(rng.choice(30, 2, replace=False).tolist()) for _ in range(n)]
    training._take_steps([model], pa.RecordBatch.from_pydict({
        "shard": np.arange(n) % 9, "fit": np.full(n, -1), "id": np.arange(n), "y": rng.normal(size=n), "pos": pairs, "val": [[1.0, 0.5]] * n}))
    assert steps == [9] * 100


def test_epochs_do_not_copy_examples(spark, capsys):
    rows = [(i, float(i % 5), [i % 7, 7 + i % 3], [1.0, 0.5], i % 2) for i in range(40)]  # made-up examples
    examples = spark.createDataFrame(rows, "example_id bigint, y double, pos array<bigint>, val array<double>, shard bigint")
    touched = spark.range(-1, 10).crossJoin(spark.range(2).toDF("shard")).selectExpr("shard", "id AS feature_id")
    model = training.init_model(spark, 10, 3)
    training.train_shards(examples, model, training.TrainConfig(epochs=5, k=3), n_shards=2, touched=touched).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Generate" not in plan


@pytest.mark.parametrize("dense", [False, True])
def test_tasks_get_parameters_first_and_no_null_lists(spark, dense):
    rows = [(i, float(i % 5), None if dense else [i % 2], [1.0, 0.5] if dense else [1.0], i % 3) for i in range(40)]  # made-up examples
    examples = spark.createDataFrame(rows, "example_id bigint, y double, pos array<bigint>, val array<double>, shard bigint")
    touched = training.all_features(examples, 2) if dense else training.touched_features(examples)
    configs = [training.TrainConfig(epochs=3, k=k) for k in (2, 3)]
    models = [training.init_model(spark, 2, cfg.k) for cfg in configs]
    stream = training.shard_stream(examples, models, configs, 1, "hash", 3, touched, 3)
    assert stream.where("pos IS NULL OR val IS NULL OR later IS NULL").count() == 0
    for task in stream.select("fit").rdd.glom().collect():
        fits = [row.fit for row in task]
        assert fits == sorted(fits, key=lambda fit: (fit < 0, fit))
    assert stream.where("fit < 0").count() == 40


@pytest.mark.parametrize("loss", ["squared", "logistic"])
def test_a_single_shard_takes_the_same_steps(loss):
    rng = np.random.default_rng(5)
    w, v, config = rng.normal(size=31), rng.normal(size=(31, 3)), training.TrainConfig(k=3, loss=loss)
    alone, other = (training.ShardModels(np.zeros(31, int), np.arange(-1, 30), w, v, config) for _ in range(2))
    at = np.column_stack([np.zeros(50, int), 1 + rng.integers(0, 15, 50), 16 + rng.integers(0, 16, 50)])  # place 31 is a filler
    x, y = np.where(at < 31, 0.5, 0.0), rng.choice([-1.0, 1.0], 50)
    x[:, 0] = 1.0
    alone.steps_alone(at, x, y)
    for i in range(50):
        other.step(at[i][:, None], x[i][:, None], y[i:i + 1])
    assert np.allclose(alone.state, other.state, rtol=1e-10, atol=1e-12)


def test_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    rows = spark.range(300).selectExpr("id % 200 AS event_id", "id % 200 AS x")
    assert common.without_copies(rows, "event_id").count() == 200
    monkeypatch.setattr(common, "ROWS_PER_TASK", 10)
    dealt = common.without_copies(rows, "event_id")
    assert dealt.count() == 200 and dealt.rdd.getNumPartitions() == 30
