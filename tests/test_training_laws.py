"""Laws of model init, growth, the split score, top k, resuming and incremental retraining."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinefm.operators import features, scoring, training


def _model(spark, n, k, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(i, float(rng.normal()), [float(x) for x in rng.normal(size=k)]) for i in range(n)]
    rows.append((-1, 0.25, [0.0] * k))
    return spark.createDataFrame(rows, "feature_id bigint, w double, v array<double>")


def _pairwise(model_rows, pos, val):
    params = {r[0]: (r[1], np.array(r[2])) for r in model_rows}
    w0 = params.get(-1, (0.0, None))[0]
    score = w0 + sum(params[p][0] * x for p, x in zip(pos, val) if p in params)
    for (i, xi), (j, xj) in itertools.combinations(list(zip(pos, val)), 2):
        if i in params and j in params:
            score += float(params[i][1] @ params[j][1]) * xi * xj
    return score


def test_init_model_norms(spark):
    model = training.init_model(spark, 50, 4, seed=1).collect()
    assert len(model) == 51
    vv = sum(x * x for r in model if r["feature_id"] >= 0 for x in r["v"])
    ww = sum(r["w"] ** 2 for r in model)
    assert abs(vv - 1) < 1e-12 and abs(ww - 1) < 1e-12
    assert all(x >= 0 for r in model for x in r["v"]) and all(r["w"] >= 0 for r in model)
    assert [r["v"] for r in model if r["feature_id"] == -1] == [[0.0] * 4]
    again = training.init_model(spark, 50, 4, seed=1).collect()
    assert sorted(model) == sorted(again)


def test_grow_model_laws(spark):
    model = _model(spark, 5, 3)
    grown = training.grow_model(model, 6, 3).collect()
    before = {r["feature_id"]: r for r in model.collect()}
    for r in grown:
        if r["feature_id"] in before:
            assert r == before[r["feature_id"]]
    new = [r for r in grown if r["feature_id"] == 5][0]
    assert abs(new["w"] - 1.0) < 1e-12 and abs(sum(x * x for x in new["v"]) - 1.0) < 1e-12
    assert sorted(training.grow_model(model, 3, 3).collect()) == sorted(model.collect())
    with pytest.raises(ValueError):
        training.grow_model(model, 6, 4)


def test_score_equals_pairwise_definition(spark):
    model = _model(spark, 8, 3)
    rows = model.collect()
    exs = [(1, 1.0, [0, 3, 5], [1.0, 2.0, 0.5]), (2, 1.0, [7], [3.0]), (3, 1.0, [1, 2, 9], [1.0, 1.0, 1.0]),
           (4, 1.0, [], [])]
    df = spark.createDataFrame(exs, "example_id bigint, label double, pos array<bigint>, val array<double>")
    got = {r["example_id"]: r["score"] for r in scoring.score_sparse(df, model).collect()}
    for eid, _, pos, val in exs:
        assert abs(got[eid] - _pairwise(rows, pos, val)) < 1e-9


def test_scores_survive_repartition(spark):
    model = _model(spark, 8, 3)
    exs = [(i, 1.0, [i % 8, (i + 3) % 8], [1.0, 0.5]) for i in range(40)]
    df = spark.createDataFrame(exs, "example_id bigint, label double, pos array<bigint>, val array<double>")
    a = sorted((r["example_id"], round(r["score"], 12)) for r in scoring.score_sparse(df, model).collect())
    b = sorted((r["example_id"], round(r["score"], 12)) for r in scoring.score_sparse(df.repartition(7), model).collect())
    assert a == b


def _planted(spark, n_examples=400, n_features=20, seed=5):
    rng = np.random.default_rng(seed)
    truth = _model(spark, n_features, 2, seed=seed + 1)
    rows = []
    for i in range(n_examples):
        pos = sorted(rng.choice(n_features, size=3, replace=False).tolist())
        rows.append((i, 0.0, pos, [1.0, 1.0, 1.0]))
    ex = spark.createDataFrame(rows, "example_id bigint, label double, pos array<bigint>, val array<double>")
    # Labels planted from a known model, so a trained model can learn them.
    labelled = scoring.score_sparse(ex.drop("label"), truth).withColumnRenamed("score", "label")
    return labelled.join(ex.select("example_id", "pos", "val"), "example_id")


def test_fit_learns_planted_labels_and_resumes_exactly(spark, scratch):
    data = _planted(spark)
    train, val = data.where("example_id % 5 != 0"), data.where("example_id % 5 = 0")
    kwargs = dict(rounds=4, epochs=2, k=2, n_shards=3, seed=7)
    full = training.fit_fm(train, val, 20, None, checkpoint_dir=f"{scratch}/full", **kwargs)
    curve = {(r["round"], r["split"]): r["loss"] for r in full.curve.collect()}
    assert len(curve) == 10
    assert curve[(4, "train")] < curve[(0, "train")] and curve[(4, "validation")] < curve[(0, "validation")]
    training.fit_fm(train, val, 20, None, checkpoint_dir=f"{scratch}/paused", stop_after=2, **kwargs)
    resumed = training.fit_fm(train, val, 20, None, checkpoint_dir=f"{scratch}/paused", resume=True, **kwargs)
    assert resumed.rounds_run == [3, 4]
    a = {r["feature_id"]: r for r in full.model.collect()}
    b = {r["feature_id"]: r for r in resumed.model.collect()}
    assert set(a) == set(b)
    for fid in a:
        assert abs(a[fid]["w"] - b[fid]["w"]) <= 1e-9 * max(1.0, abs(a[fid]["w"]))
        for x, y in zip(a[fid]["v"], b[fid]["v"]):
            assert abs(x - y) <= 1e-9 * max(1.0, abs(x))


def test_retrain_incremental(spark, scratch):
    data = _planted(spark, 200, 20)
    model = _model(spark, 18, 2, seed=11)
    result = training.retrain_incremental(data, model, 20, checkpoint_dir=f"{scratch}/retrain")
    out = {r["feature_id"]: r for r in result.model.collect()}
    assert set(out) == set(range(-1, 20))
    assert list(out[-1]["v"]) == [0.0, 0.0]
    touched = {p for r in data.collect() for p in r["pos"]}
    before = {r["feature_id"]: r for r in model.collect()}
    for fid, row in before.items():
        if fid not in touched and fid != -1:
            assert out[fid] == row
    grown = training.grow_model(model, 20, 2)

    def mse(m):
        return scoring.score_sparse(data, m, keep=["label"]).select(
            F.avg((F.col("score") - F.col("label")) ** 2)).first()[0]

    assert mse(result.model) < mse(grown)
    empty = training.retrain_incremental(data.limit(0), model, 20)
    assert sorted(empty.model.collect()) == sorted(model.collect())


def test_unsupported_mode_and_loss(spark):
    data = _planted(spark, 10, 20)
    with pytest.raises(ValueError):
        training.fit_fm(data, None, 20, mode="reg", loss="logistic")


def test_resume_without_validation(spark, scratch):
    data = _planted(spark, 120, 20)
    kwargs = dict(rounds=3, epochs=1, k=2, n_shards=2, seed=3)
    full = training.fit_fm(data, None, 20, None, checkpoint_dir=f"{scratch}/a", **kwargs)
    training.fit_fm(data, None, 20, None, checkpoint_dir=f"{scratch}/b", stop_after=1, **kwargs)
    resumed = training.fit_fm(data, None, 20, None, checkpoint_dir=f"{scratch}/b", resume=True, **kwargs)
    assert resumed.rounds_run == [2, 3]
    a = {r["feature_id"]: r["w"] for r in full.model.collect()}
    b = {r["feature_id"]: r["w"] for r in resumed.model.collect()}
    assert all(abs(a[f] - b[f]) <= 1e-9 * max(1.0, abs(a[f])) for f in a)
    assert {r["split"] for r in resumed.curve.collect()} == {"train"}


def _params(df):
    return {r["feature_id"]: np.array([r["w"], *r["v"]]) for r in df.collect()}


def test_shard_stream_does_not_depend_on_batches_or_tasks(spark):
    data = _planted(spark, 300, 20).withColumn("y", F.col("label"))
    examples, model = training.assign_shards(data, 3, seed=1), _model(spark, 20, 2)
    cfg = training.TrainConfig(epochs=3, k=2)

    def moves(**options):
        return {(r["shard"], r["feature_id"]): (r["w"], r["dw"], *r["dv"]) for r in training.train_shards(examples, model, cfg, **options).collect()}

    whole, before = moves(), spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert moves() == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    # Two shards may share a task, and tasks may stay empty.
    assert moves(n_shards=5) == whole and {shard for shard, _ in whole} == {0, 1, 2}


def test_logistic_steps_match_plain_loops(spark):
    rng = np.random.default_rng(8)
    rows = [(i, float(rng.choice([-1, 1])), sorted(rng.choice(6, 3, replace=False).tolist()), rng.normal(size=3).tolist(), 0) for i in range(40)]
    model = _model(spark, 6, 2)
    examples = spark.createDataFrame(rows, "example_id bigint, y double, pos array<bigint>, val array<double>, shard bigint")
    got = _params(training.train_shards(examples, model, training.TrainConfig(loss="logistic", k=2), order="id"))
    theta = _params(model)
    squares = {f: np.ones(3) for f in theta}
    for _, y, pos, val, _ in rows:
        s = sum(theta[f][1:] * x for f, x in zip(pos, val))
        phi = theta[-1][0] + sum(theta[f][0] * x for f, x in zip(pos, val)) + 0.5 * sum(s * s - sum((theta[f][1:] * x) ** 2 for f, x in zip(pos, val)))
        g = -y / (1 + np.exp(y * phi))
        d = {f: 0.01 * theta[f] + g * x * np.array([1.0, *(s - theta[f][1:] * x)]) for f, x in zip(pos, val)}
        d[-1] = np.array([g + 0.01 * theta[-1][0], 0.0, 0.0])
        for f, step in d.items():
            squares[f] += step * step
            theta[f] = theta[f] - 0.01 * step / np.sqrt(squares[f])
    assert all(np.allclose(got[f], theta[f], rtol=1e-9, atol=1e-12) for f in got) and set(got) == set(theta)


def test_classifier_learns(spark, scratch):
    data = _planted(spark).withColumn("label", F.when(F.col("label") > 0.5, 5.0).otherwise(1.0))
    fit = training.fit_fm(data, None, 20, rounds=4, epochs=3, k=2, n_shards=2, mode="clf", loss="logistic", alpha=0.1, checkpoint_dir=scratch)
    curve = {r["round"]: r["loss"] for r in fit.curve.collect()}
    assert curve[4] < curve[1] < curve[0]


def test_many_shards_still_learn(spark, scratch):
    data = _planted(spark, 3000, 20)
    fit = training.fit_fm(data.where("example_id % 5 > 0"), data.where("example_id % 5 = 0"), 20, rounds=2, epochs=2, k=2, n_shards=1000, checkpoint_dir=scratch)
    losses = {r["round"]: r["loss"] for r in fit.curve.where("split = 'validation'").collect()}
    assert losses[2] < losses[1] < losses[0]


def test_tuning_gives_the_models_of_single_fits(spark, scratch):
    data = _planted(spark)
    train, val = data.where("example_id % 5 > 0"), data.where("example_id % 5 = 0")
    trials = training.tune_fm(train, val, 20, [(2, 0.01), (3, 0.1)], rounds=3, epochs=2, checkpoint_dir=f"{scratch}/all")
    for trial in trials:
        alone = training.fit_fm(train, val, 20, rounds=3, epochs=2, k=trial.k, reg=trial.reg, checkpoint_dir=f"{scratch}/{trial.k}")
        a, b = _params(trial.model), _params(alone.model)
        assert set(a) == set(b) and all(np.allclose(a[f], b[f], rtol=1e-9, atol=1e-12) for f in a)
        curve = {r["split"]: r["loss"] for r in alone.curve.where("round = 3").collect()}
        assert trial.losses == pytest.approx(curve, rel=1e-9)


def test_dense_fit_equals_sparse_fit_of_full_vectors(spark, scratch):
    from pyspark.ml.functions import array_to_vector
    rng = np.random.default_rng(9)
    rows = [(i, float(rng.normal()), (rng.normal(size=6) * (rng.random(6) > 0.3)).tolist()) for i in range(200)]
    vectors = spark.createDataFrame(rows, "id bigint, target double, x array<double>")
    spoilt = vectors.limit(1).select(F.col("id") + 1000, F.lit(float("nan")), "x").union(vectors.limit(1).select(F.col("id") + 1001, "target", F.array(F.lit(1.0))))
    examples = features.vector_examples(vectors.union(spoilt), 6, "x", "target", "id")
    assert sorted(r.reason for r in examples.where("reason IS NOT NULL").collect()) == ["bad_label", "wrong_length"]
    usable = examples.where("reason IS NULL")
    as_vector = features.vector_examples(vectors.withColumn("x", array_to_vector("x")), 6, "x", "target", "id")
    assert sorted(map(tuple, as_vector.collect())) == sorted(map(tuple, usable.collect()))
    settings = dict(rounds=3, epochs=2, k=2, n_shards=2)
    dense = training.fit_fm(usable, usable.where("example_id < 50"), 6, dense=True, checkpoint_dir=f"{scratch}/dense", **settings)
    full = usable.withColumn("pos", F.sequence(F.lit(0), F.lit(5)).cast("array<bigint>"))
    sparse = training.fit_fm(full, full.where("example_id < 50"), 6, checkpoint_dir=f"{scratch}/sparse", **settings)
    a, b = _params(dense.model), _params(sparse.model)
    assert set(a) == set(b) == set(range(-1, 6)) and all(np.allclose(a[f], b[f], rtol=1e-9, atol=1e-12) for f in a)
    curves = [{(r["round"], r["split"]): r["loss"] for r in fit.curve.collect()} for fit in (dense, sparse)]
    assert curves[0] == pytest.approx(curves[1], rel=1e-9) and len(curves[0]) == 8
