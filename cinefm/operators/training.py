"""Factorization-machine training: seeded init and growth, sharded AdaGrad, averaging.

A round of training splits the examples into P shards by a seeded hash of
``example_id``. Each shard runs sequential AdaGrad over its own examples,
starting from the current model, and reports how far it moved each
parameter it touched. The new model is ``theta + (sum of shard moves) / P``,
where P counts the non-empty shards, so a feature touched by one shard moves
1/P as far as that shard moved it.

Sequential steps cannot be an aggregate, so a shard is part of one stream of
rows in one task: first the parameters of exactly the features it touches (an
equi-join, never the whole model), then its examples in the order of their
steps. Spark sorts that stream and spills it to disk. The Python worker takes
the first epoch's steps as examples arrive and keeps their features and values
in a file for the later epochs, so a shard may be larger than its memory. A
task's shards are mixed in its stream and take their steps side by side, each
on its own parameters: one array operation then serves many shards. Several
models can take their steps on the same stream.

AdaGrad, per parameter: the accumulator G starts at 1 (no epsilon); for
each example, all gradients are computed from the current parameters, then
``G += d^2`` and ``theta -= alpha * d / sqrt(G)``. The intercept is
regularised; only active features of an example are touched, except in
dense mode where every entry of the vector counts as active, so zero
entries still decay.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefm.functions.hashing import uniform01
from cinefm.operators.scoring import INTERCEPT, model_k

SUPPORTED = {("reg", "squared"), ("clf", "logistic")}


# ---------------------------------------------------------------- init and growth

def _raw_rows(ids: DataFrame, k: int, seed: int) -> DataFrame:
    return ids.select(F.col("id").alias("feature_id"),
                      uniform01(F.lit(seed), F.lit("w"), F.col("id")).alias("w"),
                      F.array(*[uniform01(F.lit(seed), F.lit("v"), F.col("id"), F.lit(f)) for f in range(k)]).alias("v"))


def _square_sums(raw: DataFrame, k: int) -> tuple[float, float]:
    row = raw.agg(F.sum(F.col("w") * F.col("w")).alias("ww"),
                  F.sum(F.aggregate("v", F.lit(0.0), lambda acc, e: acc + e * e)).alias("vv")).first()
    return float(row["ww"] or 0.0), float(row["vv"] or 0.0)


def _scaled(raw: DataFrame, w_norm: float, v_norm: float) -> DataFrame:
    return raw.select("feature_id", (F.col("w") / F.lit(w_norm)).alias("w"),
                      F.transform("v", lambda e: e / F.lit(v_norm)).alias("v"))


def init_model(spark: SparkSession, n_features: int, k: int = 4, seed: int = 0) -> DataFrame:
    """A fresh model: uniform [0, 1) draws scaled to unit norms.

    Factors of rows 0..n-1 are divided by their joint Frobenius norm; the n
    linear terms and the intercept by their joint L2 norm. Row -1 has zero
    factors. Draws are keyed by (seed, feature, factor), so they do not
    depend on partitioning.
    """
    raw = _raw_rows(spark.range(0, n_features), k, seed)
    w0 = spark.range(INTERCEPT, INTERCEPT + 1).select(
        F.col("id").alias("feature_id"), uniform01(F.lit(seed), F.lit("w"), F.col("id")).alias("w"))
    ww, vv = _square_sums(raw, k)
    w0_raw = float(w0.first()["w"])
    w_norm = math.sqrt(ww + w0_raw * w0_raw)
    v_norm = math.sqrt(vv) if vv > 0 else 1.0
    intercept = w0.select("feature_id", (F.col("w") / F.lit(w_norm)).alias("w"),
                          F.array(*[F.lit(0.0)] * k).alias("v"))
    return _scaled(raw, w_norm, v_norm).unionByName(intercept)


def grow_model(model: DataFrame, n_features: int, k: int | None = None, seed: int = 0) -> DataFrame:
    """Add rows for ids in [0, n_features) that the model lacks; existing rows stay bit-identical.

    New factors are divided by the Frobenius norm of the new block alone,
    new linear terms by their joint L2 norm (no intercept among them). The
    model never shrinks. A stored k different from the requested k fails.
    """
    stored_k = model_k(model)
    if k is not None and k != stored_k:
        raise ValueError(f"model has k = {stored_k}, but k = {k} was requested")
    spark = model.sparkSession
    new_ids = spark.range(0, n_features).join(model.select(F.col("feature_id").alias("id")), "id", "left_anti")
    raw = _raw_rows(new_ids, stored_k, seed)
    ww, vv = _square_sums(raw, stored_k)
    if ww == 0.0:
        return model.select("feature_id", "w", "v")
    grown = _scaled(raw, math.sqrt(ww), math.sqrt(vv) if vv > 0 else 1.0)
    return model.select("feature_id", "w", "v").unionByName(grown)


# ---------------------------------------------------------------- the shard kernel

@dataclass
class TrainConfig:
    """Hyper-parameters of one training round."""

    epochs: int = 1
    alpha: float = 0.01
    reg: float = 0.01
    loss: str = "squared"
    k: int = 5
    seed: int = 0


def _multipliers(phi: np.ndarray, y: np.ndarray, loss: str) -> np.ndarray:
    if loss == "squared":
        return 2.0 * (phi - y)
    m = y * phi
    # -y / (1 + exp(y * phi)), evaluated on the side that cannot overflow.
    e = np.exp(-np.abs(m))
    return -y * np.where(m >= 0, e, 1.0) / (1.0 + e)


class ShardModels:
    """One model's parameters in several shards. A step moves every shard by one example of its own."""

    def __init__(self, shards: np.ndarray, feature_ids: np.ndarray, w: np.ndarray, v: np.ndarray, cfg: TrainConfig):
        """Rows ascend by shard, then by feature id, so each shard begins with its intercept."""
        self.cfg, self.ids = cfg, feature_ids
        self.shards, self.begins = np.unique(shards, return_index=True)
        self.start = np.column_stack([w, v])
        self.start[self.begins, 1:] = 0
        # One ascending key for each row, by which a shard's features are found.
        self.span = int(feature_ids.max()) + 2
        self.keys = np.searchsorted(self.shards, shards) * self.span + feature_ids + 1
        # Per row: w and v, then their accumulators. The last row stands in where an example has fewer features than others.
        theta = np.vstack([self.start, np.zeros_like(self.start[:1])])
        self.state = np.column_stack([theta, np.ones_like(theta)])

    def step(self, at: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
        """Move by one example per column, whose first row is the intercept; columns belong to different shards."""
        cfg, width = self.cfg, self.start.shape[1]
        # One plane for each parameter and accumulator, so that every operation runs over long rows.
        state = np.ascontiguousarray(self.state.take(at, axis=0).transpose(2, 0, 1))
        theta, squares = state[:width], state[width:]
        slope = theta * x
        sums = slope.sum(axis=1)
        own = np.einsum("kms,kms->ks", slope[1:], slope[1:])
        phi = sums[0] + 0.5 * (sums[1:] ** 2 - own).sum(axis=0)
        # The slope in w is g * x, and in v it is g * x * (sum of the other features' v * x).
        np.subtract(sums[:, None], slope, out=slope)
        slope[0] = 1.0
        slope[1:, 0] = 0.0
        slope *= _multipliers(phi, y, cfg.loss) * x
        slope += cfg.reg * theta
        squares += slope * slope
        slope *= cfg.alpha
        slope /= np.sqrt(squares)
        theta -= slope
        self.state[at] = state.transpose(1, 2, 0)

    def steps_alone(self, at: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
        """Move by one example per row, one after the other: :meth:`step` for a single shard, in fewer and shorter array operations."""
        alpha, reg, width, squared = self.cfg.alpha, self.cfg.reg, self.start.shape[1], self.cfg.loss == "squared"
        tables = [np.ascontiguousarray(part) for part in (self.state[:, :width], self.state[:, width:])]
        theta, squares = (np.empty((at.shape[1], width)) for _ in tables)
        # A row is written back as one item.
        whole = lambda rows: rows.view(f"V{8 * width}").ravel()
        (all_theta, all_squares), (theta_rows, squares_rows) = map(whole, tables), map(whole, (theta, squares))
        ones = np.ones(at.shape[1])
        x = np.repeat(x[:, :, None], width, axis=2)
        x[:, 0, 1:] = 0.0  # the intercept has no factors
        for rows, value, label in zip(at, x, y.tolist(), strict=True):
            tables[0].take(rows, 0, theta, "clip")
            tables[1].take(rows, 0, squares, "clip")
            slope = theta * value
            sums = ones.dot(slope)
            others = sums - slope
            others[:, 0] = 1.0
            phi = 0.5 * float(sums[0] + slope.ravel().dot(others.ravel()))
            if squared:
                others *= 2.0 * (phi - label)
            else:
                e = math.exp(-abs(label * phi))
                others *= -label * (e if label * phi >= 0 else 1.0) / (1.0 + e)
            others *= value
            np.multiply(theta, reg, slope)
            others += slope
            np.multiply(others, others, slope)
            squares += slope
            others *= alpha
            others /= np.sqrt(squares, slope)
            theta -= others
            all_theta[rows] = theta_rows
            all_squares[rows] = squares_rows
        self.state = np.column_stack(tables)

    def rows(self, fit: int) -> Iterator[pa.RecordBatch]:
        """The parameters and how far they moved, shard by shard."""
        width = self.start.shape[1]
        for shard, a, b in zip(self.shards, self.begins, [*self.begins[1:], len(self.ids)], strict=True):
            theta = self.state[a:b, :width]
            moved = theta - self.start[a:b]
            ends = pa.array(np.arange(b - a + 1) * (width - 1), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[:, 1:].ravel())) for x in (theta, moved)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(b - a, fit, np.int32)), pa.array(np.full(b - a, shard)), pa.array(self.ids[a:b]), pa.array(theta[:, 0].copy()),
                 lists[0], pa.array(moved[:, 0].copy()), lists[1]], ["fit", "shard", "feature_id", "w", "v", "dw", "dv"])


# ---------------------------------------------------------------- rounds over shards

#: Shards that a task trains side by side; it holds the parameters of all of them.
SHARDS_AT_ONCE = 32
#: Feature values of examples that are laid out for steps at once, fillers included.
STEP_CELLS = 1 << 20

#: A model of at most this many bytes is broadcast to the joins with it.
BROADCAST_BYTES = 64 << 20


def _model_side(model: DataFrame, rows: int | None, k: int) -> DataFrame:
    side = model.select("feature_id", "w", "v")
    return F.broadcast(side) if rows is not None and rows * 8 * (k + 4) <= BROADCAST_BYTES else side


def assign_shards(examples: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Add ``shard`` = seeded hash of example_id mod P; fixed for the whole run."""
    return examples.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), F.col("example_id")), F.lit(n_shards)))


def touched_features(examples: DataFrame) -> DataFrame:
    """(shard, feature_id): the features that each shard's examples hold, and the intercept."""
    own = examples.select("shard", F.explode("pos").alias("feature_id"))
    return own.unionByName(examples.select("shard", F.lit(INTERCEPT).cast("bigint").alias("feature_id"))).distinct()


def all_features(examples: DataFrame, size: int) -> DataFrame:
    """(shard, feature_id) for vectors of ``size`` entries, which hold every feature."""
    ids = F.sequence(F.lit(INTERCEPT), F.lit(size - 1)).cast("array<bigint>")
    return examples.select("shard").distinct().select("shard", F.explode(ids).alias("feature_id"))


def shard_stream(examples: DataFrame, models: list[DataFrame], configs: list[TrainConfig], round_no: int, order: str, shards: int,
                 touched: DataFrame, model_rows: int | None) -> DataFrame:
    """The rows of :func:`train_together`'s tasks in their order: the shards' parameters (``fit`` is 0 or more), then their examples.

    Missing lists are empty, never null. Before each row that Spark sends to Python, it measures the batch so far, and to do
    so it goes through all null lists at its end again.
    """
    epochs, seed = configs[0].epochs, configs[0].seed
    none = F.array().cast("array<bigint>")
    rows = examples.select("shard", F.lit(-1).alias("fit"), F.col("example_id").alias("id"), "y", F.coalesce("pos", none).alias("pos"), "val")
    for fit, (model, cfg) in enumerate(zip(models, configs, strict=True)):
        params = touched.join(_model_side(model, model_rows, cfg.k), "feature_id", "left")
        rows = rows.unionByName(params.select(
            "shard", F.lit(fit).alias("fit"), F.col("feature_id").alias("id"), F.coalesce("w", F.lit(0.0)).alias("y"),
            none.alias("pos"), F.coalesce("v", F.array(*[F.lit(0.0)] * cfg.k)).alias("val")))
    # A task takes several shards and mixes their examples, so that it can make a step in each of them at once.
    tasks = min(shards, max(1, examples.sparkSession.sparkContext.defaultParallelism))
    placed = rows.repartitionById(tasks, F.pmod("shard", F.lit(tasks)).cast("int"))
    turn = lambda epoch: F.lit(0).cast("bigint") if order == "id" else F.xxhash64(F.lit(seed), F.lit(round_no), F.lit(epoch), F.col("id"))
    is_example = F.col("fit") < 0
    later = F.array(*[turn(epoch) for epoch in range(1, epochs)]).cast("array<bigint>")
    # Parameters come before examples. One number settles most comparisons of the sort: the part of the stream, then the top bits of
    # an example's turn or a feature's id.
    part = F.col("team") * F.lit(len(models) + 1) + F.when(is_example, F.lit(len(models))).otherwise(F.col("fit"))
    within = F.when(is_example, F.shiftright("turn", 24) + F.lit(1 << 39)).otherwise(F.pmod("id", F.lit(1 << 40)))
    return (placed.withColumns({"turn": F.when(is_example, turn(0)).otherwise(F.lit(0)), "team": F.floor(F.col("shard") / F.lit(tasks * SHARDS_AT_ONCE))})
            .withColumn("place", F.shiftleft(part, 40) + within)
            .sortWithinPartitions("place", "turn", "id", "shard")
            .select("shard", "fit", "id", "y", "pos", "val", "team", F.when(is_example, later).otherwise(none).alias("later")))


def train_together(examples: DataFrame, models: list[DataFrame], configs: list[TrainConfig], round_no: int = 1, order: str = "hash",
                   n_shards: int | None = None, touched: DataFrame | None = None, model_rows: int | None = None) -> DataFrame:
    """One round of per-shard AdaGrad for several models at once: (fit, shard, feature_id, w, v, dw, dv) for touched parameters.

    ``examples`` has example_id, y, pos, val and shard; ``fit`` is a model's place
    in the list. Every model takes its steps on the same examples in the same
    order, so the settings must agree in ``epochs`` and ``seed``. ``order``
    'hash' shuffles each epoch by a seeded hash of (round, epoch, example_id);
    'id' visits examples in ascending example_id. Dense examples have null
    ``pos`` and one value for each of ``touched``.
    """
    from cinefm.session import ship_package
    ship_package(examples.sparkSession)
    shards = n_shards or int(examples.agg(F.max("shard")).first()[0] or 0) + 1
    touched = touched_features(examples) if touched is None else touched
    epochs = configs[0].epochs
    stream = shard_stream(examples, models, configs, round_no, order, shards, touched, model_rows)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        team, params, learning, seen = None, {}, [], None

        def finish() -> Iterator[pa.RecordBatch]:
            if seen:
                seen.repeat(learning)
            for fit, model in enumerate(learning):
                yield from model.rows(fit)

        for batch in batches:
            team_of, fit_of = batch.column(6).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(team_of) != 0) | (np.diff(fit_of) != 0)) + 1
            for at, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if at == end:
                    continue
                if team_of[at] != team:
                    yield from finish()
                    team, params, learning, seen = team_of[at], {}, [], None
                part = batch.slice(at, end - at)
                if fit_of[at] >= 0:
                    params.setdefault(fit_of[at], []).append((part.column(0).to_numpy(), part.column(2).to_numpy(), part.column(3).to_numpy(),
                                                              part.column(5).flatten().to_numpy().reshape(len(part), -1)))
                    continue
                if not learning:
                    for fit in sorted(params):
                        shard_of, ids, *theta = (np.concatenate(x) for x in zip(*params.pop(fit), strict=True))
                        ascending = np.lexsort((ids, shard_of))
                        learning.append(ShardModels(*(x[ascending] for x in (shard_of, ids, *theta)), configs[fit]))
                    seen = SeenExamples() if epochs > 1 else None
                _take_steps(learning, part, seen)
        yield from finish()

    return stream.mapInArrow(train, "fit int, shard bigint, feature_id bigint, w double, v array<double>, dw double, dv array<double>")


class SeenExamples:
    """Examples that shards go through again in later epochs. Features and values wait in unnamed files, the rest in memory."""

    def __init__(self) -> None:
        self.places, self.values, self.parts = tempfile.TemporaryFile(), tempfile.TemporaryFile(), []

    def add(self, later: np.ndarray, of: np.ndarray, y: np.ndarray, lengths: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
        """``later`` has a row for each example and a column for each later epoch, by which a shard's examples are ordered."""
        self.parts.append((later, of.astype(np.int32), y, lengths.astype(np.int32)))
        self.places.write(places.astype(np.int32).tobytes())
        self.values.write(values.tobytes())

    def repeat(self, learning: list[ShardModels]) -> None:
        """Move the models by all examples once for each later epoch."""
        later, of, y, lengths = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        self.parts = []
        ends = np.cumsum(lengths, dtype=np.int64)
        for file in (self.places, self.values):
            file.flush()
        places, values = (np.memmap(file, kind, "r") if ends[-1] else np.zeros(0, kind)
                          for file, kind in ((self.places, np.int32), (self.values, np.float64)))
        size = max(1, STEP_CELLS // (int(lengths.max()) + 1))
        counts = np.bincount(of)
        for turns in later.T:
            order = np.lexsort((turns, of))
            # The first example of every shard, then the second ones, and so on.
            order = order[np.argsort(np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts), kind="stable")]
            for at in range(0, len(order), size):
                own = order[at:at + size]
                n = lengths[own].astype(np.int64)
                cells = np.arange(n.sum()) + np.repeat(ends[own] - np.cumsum(n), n)
                _move(learning, of[own], y[own], n, places[cells], values[cells])


def _take_steps(learning: list[ShardModels], examples: pa.RecordBatch, seen: SeenExamples | None = None) -> None:
    """Move the models by each example of a batch: every shard in the order of its examples, all shards side by side.

    ``seen`` notes the examples for later epochs.
    """
    lengths = examples.column(5).value_lengths().to_numpy().astype(np.int64)
    size = max(1, STEP_CELLS // (int(lengths.max()) + 1))
    if len(examples) > size:
        for at in range(0, len(examples), size):
            _take_steps(learning, examples.slice(at, size), seen)
        return
    model, ends = learning[0], np.cumsum(lengths)
    of = np.searchsorted(model.shards, examples.column(0).to_numpy())
    features = examples.column(4).flatten().to_numpy()
    if len(features) < ends[-1]:
        places = np.arange(ends[-1]) + np.repeat(model.begins[of] + 1 - ends + lengths, lengths)  # a dense vector holds every feature
    else:
        places = np.searchsorted(model.keys, np.repeat(of * model.span + 1, lengths) + features)
    placed = of, examples.column(3).to_numpy(), lengths, places, examples.column(5).flatten().to_numpy()
    _move(learning, *placed)
    if seen:
        seen.add(examples.column(7).flatten().to_numpy().reshape(len(examples), -1), *placed)


def _move(learning: list[ShardModels], of: np.ndarray, y: np.ndarray, lengths: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    """Take the steps of examples whose shards are ``of`` and whose features stand at ``places`` of the parameters."""
    model, n, width = learning[0], len(y), int(lengths.max()) + 1
    ends = np.cumsum(lengths)
    slot = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths) + 1
    if len(model.shards) == 1:
        x, at = np.zeros((n, width)), np.full((n, width), len(model.ids))
        cell = slot + np.repeat(np.arange(n) * width, lengths)
        x[:, 0], at[:, 0] = 1.0, 0
        x.ravel()[cell], at.ravel()[cell] = values, places
        for model in learning:
            model.steps_alone(at, x, y)
        return
    counts = np.bincount(of)
    turn = np.empty(n, np.int64)
    turn[np.argsort(of, kind="stable")] = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts)
    # Column ``column[i]`` has example i: first those that come first in their shards, then the second ones, and so on.
    column = np.empty(n, np.int64)
    column[np.argsort(turn, kind="stable")] = np.arange(n)
    cell = slot * n + np.repeat(column, lengths)
    x, at, labels = np.zeros((width, n)), np.full((width, n), len(model.ids)), np.empty(n)
    x[0], at[0, column], labels[column] = 1.0, model.begins[of], y
    x.ravel()[cell], at.ravel()[cell] = values, places
    ends = np.cumsum(np.bincount(turn)).tolist()
    for a, b in zip([0, *ends[:-1]], ends, strict=True):
        for model in learning:
            model.step(at[:, a:b], x[:, a:b], labels[a:b])


def train_shards(examples: DataFrame, model: DataFrame, cfg: TrainConfig, round_no: int = 1, order: str = "hash", n_shards: int | None = None,
                 touched: DataFrame | None = None, model_rows: int | None = None) -> DataFrame:
    """One round of per-shard AdaGrad for one model: (shard, feature_id, w, v, dw, dv). See :func:`train_together`."""
    return train_together(examples, [model], [cfg], round_no, order, n_shards, touched, model_rows).drop("fit")


def average_models(model: DataFrame, moves: DataFrame, n_shards: int, k: int) -> DataFrame:
    """``theta + (sum of shard moves) / P`` per parameter; untouched rows keep their values exactly.

    ``moves``: (feature_id, dw, dv) per shard. Only rows of ``model`` are
    returned, so moves of features without a model row are ignored. If both
    have a column ``fit``, each fit is averaged on its own; ``k`` is then the
    longest factor length.
    """
    keys = ["fit", "feature_id"] if "fit" in model.columns else ["feature_id"]
    sums = moves.groupBy(*keys).agg(F.sum("dw").alias("sdw"), *[F.sum(F.get("dv", F.lit(f))).alias(f"sdv{f}") for f in range(k)])
    p = F.lit(float(n_shards))
    joined = model.select(*keys, "w", "v").join(sums, keys, "left")
    moved = F.col("sdw").isNotNull()
    new_v = F.slice(F.array(*[F.get("v", F.lit(f)) + F.col(f"sdv{f}") / p for f in range(k)]), F.lit(1), F.size("v"))
    return joined.select(*keys,
                         F.when(moved, F.col("w") + F.col("sdw") / p).otherwise(F.col("w")).alias("w"),
                         F.when(moved, new_v).otherwise(F.col("v")).alias("v"))


# ---------------------------------------------------------------- the fit loop

@dataclass
class FitResult:
    """The trained model, its loss curve and the folder of its round checkpoints."""

    model: DataFrame
    curve: DataFrame
    checkpoints: str
    rounds_run: list[int] = field(default_factory=list)


def _targets(examples: DataFrame, mode: str) -> DataFrame:
    if mode == "clf":
        y = F.when(F.col("label") >= 3.5, F.lit(1.0)).otherwise(F.lit(-1.0))
    else:
        y = F.col("label")
    return examples.select("example_id", "label", y.alias("y"), "pos", "val")


def _loss_expr(mode: str):
    from cinefm.functions.fmmath import clipped_logloss, sigmoid
    if mode == "clf":
        return clipped_logloss(F.col("y"), sigmoid(F.col("score")))
    err = F.col("score") - F.col("label")
    return err * err


def evaluate_splits(model: DataFrame, splits: DataFrame, k: int, mode: str,
                    model_rows: int | None = None) -> dict[str, float]:
    """Mean loss per split in one job: {split: loss}."""
    from cinefm.operators.scoring import explode_active, score_exploded
    active = explode_active(splits, "example_id", ["split", "label", "y"])
    scored = score_exploded(active, _model_side(model, model_rows, k), k, ["example_id", "split", "label", "y"])
    rows = scored.groupBy("split").agg(F.avg(_loss_expr(mode)).alias("loss")).collect()
    return {r["split"]: float(r["loss"]) for r in rows}


def score_vectors(vectors: DataFrame, model: DataFrame, keep: list[str], vector: str = "val") -> DataFrame:
    """The columns ``keep`` and ``score`` of dense vectors, by matrix products.

    The model has one row per vector entry, so it is no larger than the vectors
    are long, and it goes to every task.
    """
    rows = model.orderBy("feature_id").collect()
    w0 = sum(r["w"] for r in rows if r["feature_id"] == INTERCEPT)
    rows = [r for r in rows if r["feature_id"] != INTERCEPT]
    w, v = np.array([r["w"] for r in rows]), np.array([r["v"] for r in rows])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), len(w))
            sums = x @ v
            phi = w0 + x @ w + 0.5 * ((sums * sums).sum(axis=1) - (x * x) @ (v * v).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(phi)], ["kept", "score"])

    kept = vectors.select(F.struct(*keep).alias("kept"), F.col(vector))
    return kept.mapInArrow(score, f"kept {kept.schema['kept'].dataType.simpleString()}, score double").select("kept.*", "score")


def evaluate_vectors(model: DataFrame, splits: DataFrame, mode: str) -> dict[str, float]:
    """:func:`evaluate_splits` for dense examples."""
    rows = score_vectors(splits, model, ["split", "label", "y"]).groupBy("split").agg(F.avg(_loss_expr(mode)).alias("loss")).collect()
    return {r["split"]: float(r["loss"]) for r in rows}


ROUND_MARKER_SCHEMA = "round int, train double, validation double, path string"


def _round_markers(spark: SparkSession, root: str) -> list:
    """The markers of completed rounds, read with their declared schema."""
    from pyspark.sql.utils import AnalysisException
    try:
        return spark.read.schema(ROUND_MARKER_SCHEMA).json(os.path.join(root, "_rounds")).collect()
    except AnalysisException:
        return []


def _committed_rounds(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(r["round"]) for r in _round_markers(spark, root))


def round_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each committed round's model, by round."""
    return {int(r["round"]): r["path"] for r in _round_markers(spark, root)}


def write_round(model: DataFrame, root: str, round_no: int) -> tuple[DataFrame, str]:
    """Write round ``round_no``'s model to a fresh folder; return it read back and the folder.

    Reading it back cuts the loop's lineage. The folder counts only once
    :func:`commit_round` has named it.
    """
    from cinefm.session import attempt_path
    path = attempt_path(root, f"round={round_no:05d}")
    model.write.parquet(path)
    return model.sparkSession.read.parquet(path), path


def commit_round(spark: SparkSession, root: str, round_no: int, losses: dict[str, float], path: str) -> None:
    """Append the marker of a completed round; a restarted run only trusts marked rounds."""
    marker = [(round_no, losses.get("train"), losses.get("validation"), path)]
    (spark.createDataFrame(marker, ROUND_MARKER_SCHEMA)
     .coalesce(1).write.mode("append").json(os.path.join(root, "_rounds")))


# Examples that one shard trains on at most, about; a shard is one task's group.
EXAMPLES_PER_SHARD = 50_000
MIN_SHARDS = 8


def shard_count(n_examples: int) -> int:
    """Shards for a training set: from its size alone, because moves are averaged over shards."""
    return max(MIN_SHARDS, -(-n_examples // EXAMPLES_PER_SHARD))


def _run_shards(spark: SparkSession, root: str, train: DataFrame, resume: bool) -> int:
    """The shard count of the run under ``root``: the one it began with, or a new one that is stored with it."""
    from cinefm.sources.commits import read_commits, write_commit
    begun = read_commits(spark, root, "shards") if resume else []
    if begun:
        return int(begun[-1]["version"])
    shards = shard_count(train.count())
    write_commit(spark, root, "shards", shards, None, root)
    return shards


def _write_examples(root: str, train: DataFrame, validation: DataFrame | None, mode: str, shards: int, seed: int,
                    size: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training examples with their shard, the examples of both splits, and the features of each shard.

    All are written once per run, so rounds read them instead of deriving them
    again. ``size`` is the length of dense examples.
    """
    from cinefm.session import attempt_path
    spark, examples, touched = train.sparkSession, attempt_path(root, "examples"), attempt_path(root, "touched")
    rows = assign_shards(_targets(train, mode), shards, seed).withColumn("split", F.lit("train"))
    if validation is not None:
        rows = rows.unionByName(_targets(validation, mode).withColumns({"shard": F.lit(-1).cast("bigint"), "split": F.lit("validation")}))
    rows.write.parquet(examples)
    stored = spark.read.parquet(examples)
    train_ex = stored.where(F.col("split") == "train")
    (touched_features(train_ex) if size is None else all_features(train_ex, size)).write.parquet(touched)
    return train_ex, stored.select("example_id", "split", "label", "y", "pos", "val"), spark.read.parquet(touched)


def fit_fm(train: DataFrame, validation: DataFrame | None, n_features: int, model: DataFrame | None = None,
           rounds: int = 50, epochs: int = 5, alpha: float = 0.01, reg: float = 0.01, k: int = 4,
           mode: str = "reg", loss: str = "squared", n_shards: int | None = None, seed: int = 0,
           every: int = 1, checkpoint_dir: str | None = None, resume: bool = False,
           stop_after: int | None = None, dense: bool = False) -> FitResult:
    """Train a factorization machine by rounds of sharded AdaGrad and model averaging.

    ``train`` and ``validation`` are validated examples (example_id, label,
    pos, val). Cold start when ``model`` is None (see :func:`init_model`),
    otherwise a warm start from ``model`` grown to ``n_features``. The
    model is checkpointed after every round under ``checkpoint_dir``; with
    ``resume`` the run continues after the latest committed round. Loss is
    evaluated at round 0 and after rounds 1, 1 + every, 1 + 2 every, ...
    ``stop_after`` ends the run early after that round (used to pause a run).
    ``dense`` examples have null ``pos`` and ``n_features`` values each, all of
    which every step updates.
    """
    if (mode, loss) not in SUPPORTED:
        raise ValueError(f"unsupported mode and loss: {mode}, {loss}")
    from cinefm.session import new_work_dir
    spark = train.sparkSession
    root = checkpoint_dir or new_work_dir(spark, "fit")
    if model is None:
        model = init_model(spark, n_features, k, seed)
    else:
        model = grow_model(model, n_features, k, seed)
    cfg = TrainConfig(epochs=epochs, alpha=alpha, reg=reg, loss=loss, k=k, seed=seed)
    shards = n_shards or _run_shards(spark, root, train, resume)
    done = _committed_rounds(spark, root) if resume else []
    train_ex, eval_ex, touched = _write_examples(root, train, validation, mode, shards, seed, n_features if dense else None)
    n_nonempty = train_ex.select("shard").distinct().count()
    curve: list[tuple[int, str, float]] = []
    start_round = 1

    def evaluate(saved: DataFrame) -> dict[str, float]:
        return evaluate_vectors(saved, eval_ex, mode) if dense else evaluate_splits(saved, eval_ex, k, mode, model_rows)

    if done:
        last = done[-1]
        model = spark.read.parquet(round_paths(spark, root)[last])
        for m in _round_markers(spark, root):
            for split in ("train", "validation"):
                if m[split] is not None:
                    curve.append((int(m["round"]), split, float(m[split])))
        start_round = last + 1
        model_rows = model.count()
    else:
        model, path0 = write_round(model, root, 0)
        # Averaging keeps the model's rows, so this count holds for every round.
        model_rows = model.count()
        losses0 = evaluate(model)
        commit_round(spark, root, 0, losses0, path0)
        for split, value in losses0.items():
            curve.append((0, split, value))
    ran = []

    def finish(r: int, saved: DataFrame, path: str) -> list[tuple[int, str, float]]:
        evaluate_now = (r - 1) % every == 0 or r == rounds
        losses = evaluate(saved) if evaluate_now else {}
        commit_round(spark, root, r, losses, path)
        return [(r, split, value) for split, value in losses.items()]

    if n_nonempty > 0:
        # A round's evaluation and marker need only that round's written model, so they run
        # in a second driver thread while the next round trains. Each marker still follows
        # its own model folder, and the run waits for every marker before returning.
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=1) as pool:
            pending = []
            for r in range(start_round, rounds + 1):
                moves = train_shards(train_ex, model, cfg, r, n_shards=shards, touched=touched, model_rows=model_rows)
                model, path = write_round(average_models(model, moves, n_nonempty, k), root, r)
                pending.append(pool.submit(finish, r, model, path))
                ran.append(r)
                if stop_after is not None and r >= stop_after:
                    break
            for done_round in pending:
                curve.extend(done_round.result())
    curve_df = spark.createDataFrame(sorted(set(curve)), "round int, split string, loss double")
    return FitResult(model=model, curve=curve_df, checkpoints=root, rounds_run=ran)


@dataclass
class Trial:
    """One setting of a search: its model after the last round, and the mean losses of that."""

    k: int
    reg: float
    model: DataFrame
    losses: dict[str, float]


def tune_fm(train: DataFrame, validation: DataFrame, n_features: int, settings: list[tuple[int, float]], rounds: int = 10, epochs: int = 5,
            alpha: float = 0.01, mode: str = "reg", loss: str = "squared", seed: int = 0, checkpoint_dir: str | None = None) -> list[Trial]:
    """Fit a model from a cold start for each (factor length, penalty), all in one pass per round over the same shards.

    Every setting gives the model that :func:`fit_fm` gives for it.
    """
    if (mode, loss) not in SUPPORTED:
        raise ValueError(f"unsupported mode and loss: {mode}, {loss}")
    from cinefm.session import attempt_path, new_work_dir
    spark = train.sparkSession
    root = checkpoint_dir or new_work_dir(spark, "tune")
    shards = shard_count(train.count())
    configs = [TrainConfig(epochs=epochs, alpha=alpha, reg=reg, loss=loss, k=k, seed=seed) for k, reg in settings]
    train_ex, eval_ex, touched = _write_examples(root, train, validation, mode, shards, seed)
    n_nonempty = max(1, train_ex.select("shard").distinct().count())

    def write(models: DataFrame, round_no: int) -> tuple[DataFrame, list[DataFrame]]:
        path = attempt_path(root, f"round={round_no:05d}")
        models.write.partitionBy("fit").parquet(path)
        saved = spark.read.schema("feature_id bigint, w double, v array<double>, fit int").parquet(path)
        return saved, [saved.where(F.col("fit") == fit).drop("fit") for fit in range(len(configs))]

    start = None
    for fit, cfg in enumerate(configs):
        fresh = init_model(spark, n_features, cfg.k, seed).withColumn("fit", F.lit(fit))
        start = fresh if start is None else start.unionByName(fresh)
    saved, models = write(start, 0)
    for round_no in range(1, rounds + 1):
        moves = train_together(train_ex, models, configs, round_no, n_shards=shards, touched=touched, model_rows=n_features + 1)
        saved, models = write(average_models(saved, moves, n_nonempty, max(cfg.k for cfg in configs)), round_no)
    return [Trial(cfg.k, cfg.reg, model, evaluate_splits(model, eval_ex, cfg.k, mode, n_features + 1))
            for cfg, model in zip(configs, models, strict=True)]


def retrain_incremental(examples: DataFrame, model: DataFrame, n_features: int, seed: int = 0,
                        n_shards: int | None = None, checkpoint_dir: str | None = None) -> FitResult:
    """Warm-start one round, one epoch, squared loss, step and penalty 0.01 on new examples.

    The model is first grown to ``n_features``. An empty batch returns the
    model exactly as it is, without new features.
    """
    k = model_k(model)
    if examples.isEmpty():
        return FitResult(model=model, curve=model.sparkSession.createDataFrame([], "round int, split string, loss double"), checkpoints="")
    return fit_fm(examples, None, n_features, model=model, rounds=1, epochs=1, alpha=0.01, reg=0.01, k=k,
                  mode="reg", loss="squared", n_shards=n_shards, seed=seed, checkpoint_dir=checkpoint_dir)
