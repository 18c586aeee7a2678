"""Exact values of the score, gradients, AdaGrad steps and averaging on a four-feature model.

The model has k = 2 and w0 = 0.5; steps use alpha = lambda = 0.01 and
squared loss. Expected values were computed from the pairwise definition
of the model, independently of this library.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinefm.operators import scoring, training

TOL = 1e-8

MODEL = [(-1, 0.5, [0.0, 0.0]), (0, 0.125, [0.5, -0.25]), (1, -0.25, [0.25, 0.5]),
         (2, 0.5, [-0.5, 0.75]), (3, 0.25, [1.0, 0.5])]
EXAMPLES = [(1, 4.0, [0, 2, 3], [1.0, 2.0, 1.0]), (2, 1.0, [1, 3], [1.0, 1.0]), (3, 2.5, [0, 1], [1.0, 1.0])]


@pytest.fixture()
def model(spark):
    return spark.createDataFrame(MODEL, "feature_id bigint, w double, v array<double>")


@pytest.fixture()
def examples(spark):
    return spark.createDataFrame(EXAMPLES, "example_id bigint, label double, pos array<bigint>, val array<double>")


def _params(df):
    return {r["feature_id"]: (r["w"], list(r["v"])) for r in df.collect()}


def _close(a, b):
    assert abs(a - b) < TOL, (a, b)


def test_scores_and_probabilities(model, examples):
    scored = scoring.predict_probability(scoring.score_sparse(examples, model, keep=["label"]))
    got = {r["example_id"]: (r["score"], r["probability"]) for r in scored.collect()}
    _close(got[1][0], 1.125)
    _close(got[2][0], 1.0)
    _close(got[3][0], 0.375)
    _close(got[1][1], 0.754914987)
    _close(got[2][1], 0.731058579)
    _close(got[3][1], 0.592666600)


def test_squared_and_logistic_multipliers(model, examples):
    grads = scoring.loss_gradients(examples, model, "squared", 0.01)
    intercept = {r["example_id"]: r["dw"] for r in grads.where("feature_id = -1").collect()}
    _close(intercept[1], -5.75 + 0.01 * 0.5)
    _close(intercept[2], 0.0 + 0.005)
    _close(intercept[3], -4.25 + 0.005)
    signed = examples.withColumn("y", F.when(F.col("example_id") == 2, -1.0).otherwise(1.0))
    logistic = scoring.loss_gradients(signed, model, "logistic", 0.01)
    li = {r["example_id"]: r["dw"] for r in logistic.where("feature_id = -1").collect()}
    _close(li[1], -0.245085013 + 0.005)
    _close(li[2], 0.731058579 + 0.005)
    _close(li[3], -0.407333400 + 0.005)


def test_gradient_on_a(model, examples):
    grads = scoring.loss_gradients(examples.where("example_id = 1"), model, "squared", 0.01)
    got = {r["feature_id"]: (r["dw"], list(r["dv"])) for r in grads.collect()}
    _close(got[-1][0], -5.745)
    _close(got[0][0], -5.74875)
    _close(got[2][0], -11.495)
    _close(got[3][0], -5.7475)
    for fid, want in {0: [0.005, -11.5025], 2: [-17.255, -2.8675], 3: [2.885, -7.1825]}.items():
        for g, w in zip(got[fid][1], want):
            _close(g, w)
    assert 1 not in got


def _one_shard(examples, model, n_shards=1, shard_of=None):
    shard = F.lit(0) if shard_of is None else shard_of
    ex = examples.withColumn("y", F.col("label")).withColumn("shard", shard.cast("bigint"))
    cfg = training.TrainConfig(epochs=1, alpha=0.01, reg=0.01, loss="squared", k=2, seed=0)
    return training.train_shards(ex, model, cfg, order="id", n_shards=n_shards)


SPARSE_A = {-1: (0.509851866, []), 0: (0.134852055, [0.499950001, -0.240037578]), 1: (-0.25, [0.25, 0.5]),
            2: (0.509962373, [-0.490016751, 0.759442299]), 3: (0.259851992, [0.990551503, 0.509904465])}


def test_sparse_step_on_a(model, examples):
    trained = _params(_one_shard(examples.where("example_id = 1"), model))
    for fid, (w, v) in SPARSE_A.items():
        if fid == 1:
            assert fid not in trained
            continue
        _close(trained[fid][0], w)
        for a, b in zip(trained[fid][1], v):
            _close(a, b)


def test_dense_step_on_a_decays_zero_feature(spark, model):
    dense = spark.createDataFrame([(1, 4.0, [0, 1, 2, 3], [1.0, 0.0, 2.0, 1.0])],
                                  "example_id bigint, label double, pos array<bigint>, val array<double>")
    trained = _params(_one_shard(dense, model))
    _close(trained[1][0], -0.249975)
    _close(trained[1][1][0], 0.249975)
    _close(trained[1][1][1], 0.499950001)
    _close(trained[0][0], 0.134852055)


ONE_SHARD_ABC = {-1: (0.515608018, None), 0: (0.140694548, [0.507170049, -0.238246263]),
                 1: (-0.240692347, [0.258559270, 0.492605316]), 2: (0.509962373, [-0.490016751, 0.759442299]),
                 3: (0.259771110, [0.990482557, 0.509866692])}


def test_one_shard_over_a_b_c(model, examples):
    trained = _params(_one_shard(examples, model))
    for fid, (w, v) in ONE_SHARD_ABC.items():
        _close(trained[fid][0], w)
        for a, b in zip(trained[fid][1], v or []):
            _close(a, b)


MEAN_AB = {-1: (0.504900933, [0.0, 0.0]), 0: (0.129926027, [0.499975000, -0.245018789]),
           1: (-0.249987500, [0.249987500, 0.499975000]), 2: (0.504981187, [-0.495008376, 0.754721150]),
           3: (0.254913496, [0.995225754, 0.504927233])}


def test_mean_of_shards_a_and_b(model, examples):
    ab = examples.where("example_id IN (1, 2)")
    moves = _one_shard(ab, model, n_shards=2, shard_of=F.col("example_id") - 1).select("feature_id", "dw", "dv")
    averaged = _params(training.average_models(model, moves, 2, 2))
    for fid, (w, v) in MEAN_AB.items():
        _close(averaged[fid][0], w)
        for a, b in zip(averaged[fid][1], v):
            _close(a, b)


def test_example_without_features_scores_intercept(spark, model):
    empty = spark.createDataFrame([(9, 1.0, [], [])], "example_id bigint, label double, pos array<bigint>, val array<double>")
    _close(scoring.score_sparse(empty, model).first()["score"], 0.5)
