"""The single-shard AdaGrad epoch equals a plain-Python implementation on the stored queue and model."""

from __future__ import annotations

import math

from cinefm.plans import model as model_jobs
from cinefm.plans.scoring import QUEUE_CTES_SQL
from oracle import duck


def _epoch(examples, params, k, alpha=0.01, reg=0.01):
    """Sequential sparse AdaGrad, one pass in the given order; missing parameters start at zero."""
    w = {f: p[0] for f, p in params.items()}
    v = {f: list(p[1]) for f, p in params.items()}
    gw = {}
    gv = {}
    for _, label, pos, val in examples:
        for f in pos:
            w.setdefault(f, 0.0)
            v.setdefault(f, [0.0] * k)
        w0 = w.get(-1, 0.0)
        s = [sum(v[f][j] * x for f, x in zip(pos, val)) for j in range(k)]
        q = sum((v[f][j] * x) ** 2 for f, x in zip(pos, val) for j in range(k))
        phi = w0 + sum(w[f] * x for f, x in zip(pos, val)) + 0.5 * (sum(a * a for a in s) - q)
        g = 2.0 * (phi - label)
        grads = {-1: (g + reg * w0, None)}
        for f, x in zip(pos, val):
            grads[f] = (g * x + reg * w[f], [g * x * (s[j] - v[f][j] * x) + reg * v[f][j] for j in range(k)])
        for f, (dw, dv) in grads.items():
            gw[f] = gw.get(f, 1.0) + dw * dw
            w[f] = w.get(f, 0.0) - alpha * dw / math.sqrt(gw[f])
            if dv is not None:
                acc = gv.setdefault(f, [1.0] * k)
                for j in range(k):
                    acc[j] += dv[j] * dv[j]
                    v[f][j] -= alpha * dv[j] / math.sqrt(acc[j])
    return w, v


def _one_shard_epoch(spark, tables_dir):
    """The trainer's kernel over the whole small queue as one shard, in ascending example_id."""
    from pyspark.sql import functions as F

    from cinefm.operators import training
    from cinefm.plans.scoring import queue_usable
    examples = queue_usable(spark, tables_dir).withColumns({"y": F.col("label"), "shard": F.lit(0).cast("bigint")})
    model = model_jobs.load_model(spark, tables_dir)
    config = training.TrainConfig(epochs=1, alpha=0.01, reg=0.01, loss="squared", k=5, seed=42)
    trained = training.train_shards(examples, model, config, order="id").select("feature_id", "w", "v")
    return trained.unionByName(model.join(trained.select("feature_id"), "feature_id", "left_anti").select("feature_id", "w", "v"))


def test_single_shard_epoch_matches_plain_python(spark, sf001):
    con = duck(sf001)
    examples = con.execute(QUEUE_CTES_SQL + " SELECT example_id, label, pos, val FROM usable ORDER BY example_id") \
        .fetchall()
    params = {r[0]: (r[1], r[2]) for r in con.execute("SELECT feature_id, w, v FROM fm_model").fetchall()}
    w, v = _epoch(examples, params, 5)
    got = {r["feature_id"]: r for r in _one_shard_epoch(spark, sf001).collect()}
    assert set(got) == set(w)
    for f in w:
        assert abs(got[f]["w"] - w[f]) < 1e-9
        if f != -1:
            for a, b in zip(got[f]["v"], v[f]):
                assert abs(a - b) < 1e-9
