"""Model jobs: store, flat layout, init and growth, shard training, fitting and curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefm.operators import features as feat
from cinefm.operators import training as tr
from cinefm.operators.scoring import loss_gradients, model_k
from cinefm.plans.context import publish, table
from cinefm.plans.scoring import LOSS_GRADIENTS_SQL, log_examples, queue_usable
from cinefm.session import new_work_dir
from cinefm.sources import model_store as store
from cinefm.sources.tables import table_path

SEED = 0


def _n_features(spark: SparkSession, tables_dir: str) -> int:
    return feat.n_features_value(table(spark, tables_dir, "movies"), table(spark, tables_dir, "users"))


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored model after its shape checks; an empty store gives a fresh model."""
    return store.load_model(spark, table_path(tables_dir, "fm_model"),
                            n_features=lambda: _n_features(spark, tables_dir), k=5, seed=SEED)


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored model as a new committed version and read it back through the store.

    The save is issued twice with the same batch id, as a retried publish
    would be; the second finds the batch committed and adds no version.
    """
    root = new_work_dir(spark, "model_store")
    model = load_model(spark, tables_dir)
    store.save_model(model, root, "fm_model")
    store.save_model(model, root, "fm_model")
    return store.current_model(spark, root)


def export_model_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model in the two-array layout: row-major factors and linear terms with the intercept last."""
    return store.export_model_flat(load_model(spark, tables_dir))


def import_model_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model rebuilt from its two-array layout (a lossless round trip)."""
    model = load_model(spark, tables_dir)
    return store.import_model_flat(store.export_model_flat(model), model_k(model))


def init_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh unit-norm model of k = 4 for the current feature space."""
    return tr.init_model(spark, _n_features(spark, tables_dir), 4, SEED)


def grow_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored model with rows added for features it lacks."""
    return tr.grow_model(load_model(spark, tables_dir), _n_features(spark, tables_dir), 5, SEED)


def average_models(spark: SparkSession, tables_dir: str, n_shards: int = 4) -> DataFrame:
    """Shard moves (-0.01 x summed gradients per shard = example_id mod 4) averaged into the model."""
    usable = queue_usable(spark, tables_dir)
    model = load_model(spark, tables_dir)
    k = model_k(model)
    grads = loss_gradients(usable, model, "squared", 0.01, k)
    moves = grads.select(F.pmod("example_id", F.lit(n_shards)).alias("shard"), "feature_id",
                         (F.col("dw") * -0.01).alias("dw"), F.transform("dv", lambda e: e * -0.01).alias("dv"))
    p = usable.select(F.pmod("example_id", F.lit(n_shards)).alias("shard")).distinct().count()
    return tr.average_models(model, moves.select("feature_id", "dw", "dv"), max(p, 1), k)


def train_shards_sparse(spark: SparkSession, tables_dir: str, n_shards: int | None = None, epochs: int = 5) -> DataFrame:
    """Per-shard parameter moves of shuffled sparse AdaGrad on the usable queue."""
    model = load_model(spark, tables_dir)
    k = model_k(model)
    usable = queue_usable(spark, tables_dir).withColumn("y", F.col("label"))
    examples = tr.assign_shards(usable, n_shards or tr.shard_count(usable.count()), SEED)
    cfg = tr.TrainConfig(epochs=epochs, alpha=0.01, reg=0.01, loss="squared", k=k, seed=SEED)
    return tr.train_shards(examples, model, cfg).select("shard", "feature_id", "dw", "dv")


def train_shards_dense(spark: SparkSession, tables_dir: str, n_shards: int | None = None, epochs: int = 5) -> DataFrame:
    """Per-shard moves of dense AdaGrad on embeddings: every entry is active, so zeros still decay.

    Examples are the embeddings (features 0..63) with target label mod 2;
    vectors without exactly 64 finite entries cannot be trained on and are skipped.
    """
    model = load_model(spark, tables_dir)
    k = model_k(model)
    rows = table(spark, tables_dir, "embeddings").select("vec_id", "embedding", F.pmod("label", F.lit(2)).alias("target"))
    usable = feat.vector_examples(rows, 64, "embedding", "target", "vec_id").where(F.col("reason").isNull()).withColumn("y", F.col("label"))
    examples = tr.assign_shards(usable, n_shards or tr.shard_count(usable.count()), SEED)
    cfg = tr.TrainConfig(epochs=epochs, alpha=0.01, reg=0.01, loss="squared", k=k, seed=SEED)
    return tr.train_shards(examples, model, cfg, touched=tr.all_features(examples, 64)).select("shard", "feature_id", "dw", "dv")


def _fit(spark: SparkSession, tables_dir: str, mode: str, loss: str, rounds: int = 50,
         every: int = 1) -> tr.FitResult:
    train = log_examples(spark, tables_dir)
    validation = queue_usable(spark, tables_dir)
    return tr.fit_fm(train, validation, _n_features(spark, tables_dir), None, rounds=rounds, epochs=5,
                     alpha=0.01, reg=0.01, k=4, mode=mode, loss=loss, seed=SEED, every=every)


def fit_fm(spark: SparkSession, tables_dir: str, rounds: int = 50) -> DataFrame:
    """A regression model trained from a cold start on the whole rating log."""
    return _fit(spark, tables_dir, "reg", "squared", rounds).model


def fit_fm_classifier(spark: SparkSession, tables_dir: str, rounds: int = 50) -> DataFrame:
    """A like / dislike classifier (rating >= 3.5) trained by logistic loss."""
    return _fit(spark, tables_dir, "clf", "logistic", rounds).model


def loss_curve(spark: SparkSession, tables_dir: str, rounds: int = 50) -> DataFrame:
    """Training and validation MSE of the regression fit at round 0 and after every round."""
    return _fit(spark, tables_dir, "reg", "squared", rounds).curve


def tune_fm(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Losses of the regression fit under several factor lengths and penalties; the best model is published with its setting."""
    trials = tr.tune_fm(log_examples(spark, tables_dir), queue_usable(spark, tables_dir), _n_features(spark, tables_dir),
                        [(k, reg) for k in (4, 5) for reg in (0.01, 0.1)], rounds=rounds, seed=SEED)
    best = min(trials, key=lambda t: (t.losses.get("validation", float("inf")), t.k, -t.reg))
    publish(best.model, "tuned_model", note=f"k={best.k}, penalty={best.reg}")
    return spark.createDataFrame([(t.k, t.reg, t.losses.get("train"), t.losses.get("validation"), t is best) for t in trials],
                                 "k int, penalty double, train_loss double, validation_loss double, best boolean")


def _warm_fit(spark: SparkSession, tables_dir: str, rounds: int, root: str, resume: bool = False,
              stop_after: int | None = None) -> tr.FitResult:
    model = load_model(spark, tables_dir)
    return tr.fit_fm(log_examples(spark, tables_dir), None, _n_features(spark, tables_dir), model,
                     rounds=rounds, epochs=5, alpha=0.01, reg=0.01, k=model_k(model), mode="reg",
                     loss="squared", seed=SEED, checkpoint_dir=root, resume=resume, stop_after=stop_after)


def checkpoint_rounds(spark: SparkSession, tables_dir: str, rounds: int = 5) -> DataFrame:
    """A warm-started run on the rating log with a model saved after every round.

    Returns one row per saved round read back from its checkpoint: round,
    rows, the sum of linear weights and the recorded training loss.
    """
    root = new_work_dir(spark, "checkpoint_rounds")
    result = _warm_fit(spark, tables_dir, rounds, root)
    curve = {r["round"]: r["loss"] for r in result.curve.where(F.col("split") == "train").collect()}
    paths = tr.round_paths(spark, root)
    rows = []
    for r in range(1, rounds + 1):
        saved = spark.read.parquet(paths[r])
        stats = saved.agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("sw")).first()
        rows.append((r, int(stats["n"]), float(stats["sw"]), curve.get(r)))
    return spark.createDataFrame(rows, "round int, n_rows bigint, sum_w double, train_loss double")


def resume_training_from_checkpoint(spark: SparkSession, tables_dir: str, rounds: int = 5,
                                    stop_after: int = 2) -> DataFrame:
    """Stop a warm-started 5-round run after ``stop_after`` rounds, resume it, return the final model."""
    root = new_work_dir(spark, "resume")
    _warm_fit(spark, tables_dir, rounds, root, stop_after=stop_after)
    return _warm_fit(spark, tables_dir, rounds, root, resume=True).model


def retrain_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored model warm-started on the queue for one round, published as a new version."""
    queue = table(spark, tables_dir, "live_examples")
    valid = feat.usable_examples(queue, None)
    model = load_model(spark, tables_dir)
    result = tr.retrain_incremental(valid, model, _n_features(spark, tables_dir), SEED)
    root = new_work_dir(spark, "model_store")
    store.save_model(result.model, root, "retrain")
    return store.current_model(spark, root)


EXPORT_MODEL_FLAT_SQL = """
WITH n AS (SELECT max(feature_id) + 1 AS n FROM fm_model)
SELECT 'w' AS block, feature_id * 5 + f - 1 AS position, v[f] AS value
FROM fm_model, range(1, 6) AS r(f) WHERE feature_id >= 0
UNION ALL SELECT 'b', feature_id, w FROM fm_model WHERE feature_id >= 0
UNION ALL SELECT 'b', (SELECT n FROM n), w FROM fm_model WHERE feature_id = -1"""

IMPORT_MODEL_FLAT_SQL = """
SELECT feature_id, w, v FROM fm_model"""

LOAD_MODEL_SQL = IMPORT_MODEL_FLAT_SQL

SAVE_MODEL_SQL = IMPORT_MODEL_FLAT_SQL

AVERAGE_MODELS_SQL = LOSS_GRADIENTS_SQL.replace("SELECT feat.example_id, feat.f AS feature_id,", """,
grads AS (SELECT feat.example_id, feat.f AS feature_id,""", 1) + """),
p AS (SELECT count(DISTINCT example_id % 4) AS p FROM usable),
moves AS (
  SELECT feature_id, -0.01 * sum(dw) AS mw,
    -0.01 * sum(dv[1]) AS m1, -0.01 * sum(dv[2]) AS m2, -0.01 * sum(dv[3]) AS m3,
    -0.01 * sum(dv[4]) AS m4, -0.01 * sum(dv[5]) AS m5
  FROM grads GROUP BY feature_id
)
SELECT m.feature_id,
  CASE WHEN mv.feature_id IS NULL THEN m.w ELSE m.w + mv.mw / (SELECT p FROM p) END AS w,
  CASE WHEN mv.feature_id IS NULL THEN m.v ELSE [m.v[1] + mv.m1 / (SELECT p FROM p), m.v[2] + mv.m2 / (SELECT p FROM p),
    m.v[3] + mv.m3 / (SELECT p FROM p), m.v[4] + mv.m4 / (SELECT p FROM p), m.v[5] + mv.m5 / (SELECT p FROM p)] END AS v
FROM fm_model m LEFT JOIN moves mv ON mv.feature_id = m.feature_id"""
