"""Properties: dense equals sparse, gradients equal finite differences, picks are distinct and unseen."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cinefm.operators import scoring
from cinefm.plans import recommend


def _model(spark, n=6, k=3, seed=2):
    rng = np.random.default_rng(seed)
    rows = [(i, float(rng.normal()), [float(x) for x in rng.normal(size=k)]) for i in range(n)]
    rows.append((-1, 0.3, [0.0] * k))
    return spark.createDataFrame(rows, "feature_id bigint, w double, v array<double>"), rows


def test_dense_equals_sparse(spark):
    model, _ = _model(spark)
    vectors = [(1, [0.5, 0.0, 2.0, 0.0, -1.0, 0.0]), (2, [0.0] * 6), (3, [1.0, 1.0, 1.0, 1.0, 1.0, 1.0]),
               (4, None), (5, [1.0, None, 0.0, 0.0, 0.0, 0.0])]
    dense = spark.createDataFrame(vectors, "vec_id bigint, x array<double>")
    got = {r["vec_id"]: r["score"] for r in scoring.score_dense(dense, model).collect()}
    sparse_rows = [(i, 0.0, [j for j, x in enumerate(v) if x], [x for x in v if x]) for i, v in vectors[:3]]
    sparse = spark.createDataFrame(sparse_rows, "example_id bigint, label double, pos array<bigint>, val array<double>")
    want = {r["example_id"]: r["score"] for r in scoring.score_sparse(sparse, model).collect()}
    for i in want:
        assert abs(got[i] - want[i]) < 1e-12
    assert got[4] is None and got[5] is None


def _loss(rows, pos, val, y, reg, touched):
    params = {r[0]: (r[1], np.array(r[2])) for r in rows}
    w0 = params[-1][0]
    s = sum(params[p][1] * x for p, x in zip(pos, val))
    q = sum((params[p][1] * x) ** 2 for p, x in zip(pos, val)).sum()
    phi = w0 + sum(params[p][0] * x for p, x in zip(pos, val)) + 0.5 * (float(s @ s) - q)
    penalty = sum(params[f][0] ** 2 + float(params[f][1] @ params[f][1]) for f in touched)
    return (phi - y) ** 2 + reg / 2 * penalty


def test_gradients_equal_finite_differences(spark):
    model, rows = _model(spark)
    pos, val, y, reg, h = [0, 2, 5], [1.0, 0.5, 2.0], 3.0, 0.01, 1e-6
    ex = spark.createDataFrame([(1, y, pos, val)], "example_id bigint, label double, pos array<bigint>, val array<double>")
    grads = {r["feature_id"]: (r["dw"], list(r["dv"])) for r in scoring.loss_gradients(ex, model, "squared", reg).collect()}
    touched = [-1, *pos]
    for f in touched:
        for j in range(-1, 3):
            plus = [list(r) for r in rows]
            minus = [list(r) for r in rows]
            for table, sign in ((plus, 1), (minus, -1)):
                row = next(r for r in table if r[0] == f)
                if j < 0:
                    row[1] += sign * h
                else:
                    row[2] = list(row[2])
                    row[2][j] += sign * h
            numeric = (_loss(plus, pos, val, y, reg, touched) - _loss(minus, pos, val, y, reg, touched)) / (2 * h)
            analytic = grads[f][0] if j < 0 else grads[f][1][j]
            if f == -1 and j >= 0:
                continue
            assert abs(numeric - analytic) < 1e-5, (f, j, numeric, analytic)


def test_picks_are_distinct_unseen_and_at_most_40(spark, sf001):
    picks = recommend.refresh_recommendations(spark, sf001)
    per_user = picks.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("movie_id").alias("d"))
    assert all(r["n"] == r["d"] and r["n"] <= 40 for r in per_user.collect())
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet").select("user_id", "movie_id")
    assert picks.join(ratings, ["user_id", "movie_id"]).count() == 0


def test_shard_balance_accounts_for_every_example(spark):
    from cinefm.operators import monitoring, training
    rows = [(i, 1.0, [i % 7, 100 + i % 3], [1.0, 1.0]) for i in range(500)]
    ex = spark.createDataFrame(rows, "example_id bigint, label double, pos array<bigint>, val array<double>")
    got = {r["shard"]: r for r in monitoring.shard_balance(ex, 4, seed=2).collect()}
    assert sum(r["n_examples"] for r in got.values()) == 500
    assert abs(sum(r["share"] for r in got.values()) - 1.0) < 1e-12
    sharded = training.assign_shards(ex, 4, 2).collect()
    for shard, r in got.items():
        mine = [x for x in sharded if x["shard"] == shard]
        assert r["n_examples"] == len(mine)
        assert r["n_features"] == len({p for x in mine for p in x["pos"]})
