"""Example building, validation, scoring and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefm.operators import features as feat
from cinefm.operators import metrics as met
from cinefm.operators import scoring as sc
from cinefm.operators.recommend import candidate_items
from cinefm.plans.context import PARSED_MOVIES_CTE_SQL, table
from cinefm.session import new_work_dir
from cinefm.sources.commits import write_commit


def _n_features(spark: SparkSession, tables_dir: str) -> int:
    return feat.n_features_value(table(spark, tables_dir, "movies"), table(spark, tables_dir, "users"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie features followed by the user's feature for every logged rating."""
    return feat.assemble_features(table(spark, tables_dir, "ratings"), table(spark, tables_dir, "movies"),
                                  table(spark, tables_dir, "users"))


def build_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated examples from the rating log; rejected rows are written with their reason."""
    checked = feat.build_examples_with_rejects(table(spark, tables_dir, "ratings"), table(spark, tables_dir, "movies"),
                                               table(spark, tables_dir, "users"))
    root = new_work_dir(spark, "examples")
    checked.write.parquet(f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    stored.where(F.col("reason").isNotNull()).write.parquet(f"{root}/rejects")
    write_commit(spark, root, "examples", 1, "log", f"{root}/checked")
    return stored.where(F.col("reason").isNull()).drop("reason")


def validate_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each queued example with the first reason it cannot be trained on; invalid ones are quarantined."""
    checked = feat.validate_examples(table(spark, tables_dir, "live_examples"), _n_features(spark, tables_dir))
    root = new_work_dir(spark, "queue_check")
    checked.write.parquet(f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    queue = table(spark, tables_dir, "live_examples").dropDuplicates(["example_id"])
    queue.join(stored.where(F.col("reason").isNotNull()), "example_id") \
        .write.parquet(f"{root}/quarantine")
    write_commit(spark, root, "queue_check", 1, "queue", f"{root}/quarantine")
    return stored


def signed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels recoded for classification: 0 to -1, everything else to +1."""
    return feat.signed_labels(table(spark, tables_dir, "live_examples"))


def queue_usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct queued examples that validation accepts."""
    return feat.usable_examples(table(spark, tables_dir, "live_examples"), _n_features(spark, tables_dir))


def score_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factorization-machine score of every usable queued example."""
    return sc.score_sparse(queue_usable(spark, tables_dir), table(spark, tables_dir, "fm_model"), keep=["label"])


def score_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of dense vectors (embeddings as features 0..63), skipping zero entries."""
    dense = table(spark, tables_dir, "embeddings").select(
        "vec_id", F.pmod(F.col("label"), F.lit(2)).alias("label"), F.col("embedding").alias("x"))
    model = table(spark, tables_dir, "fm_model")
    return sc.score_dense(dense, model, "vec_id", "x", keep=["label"]).select("vec_id", "label", "score")


def predict_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of usable queued examples turned into probabilities."""
    return sc.predict_probability(score_sparse(spark, tables_dir)).select("example_id", "score", "probability")


def item_partial_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate movie, its own score part and factor sums."""
    return sc.item_partial_scores(candidate_items(table(spark, tables_dir, "movies")), table(spark, tables_dir, "fm_model"))


def log_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.build_examples(table(spark, tables_dir, "ratings"), table(spark, tables_dir, "movies"),
                               table(spark, tables_dir, "users"))


def score_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every usable rating of the log with the current model."""
    log = (table(spark, tables_dir, "ratings").dropDuplicates(["event_id"])
           .select(F.col("event_id").alias("example_id"), F.col("rating").alias("label"), "movie_id", "user_id"))
    items = feat.parse_feature_lists(table(spark, tables_dir, "movies"))
    return sc.score_rating_log(log, items, table(spark, tables_dir, "users"), table(spark, tables_dir, "fm_model"),
                               _n_features(spark, tables_dir))


def evaluate_model_on_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of the current model over the whole rating log."""
    return met.evaluate_mse(score_rating_log(spark, tables_dir))


def evaluate_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of the current model on the usable queue."""
    return met.evaluate_mse(score_sparse(spark, tables_dir))


def evaluate_logloss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log loss of the current model in classification mode on the usable queue."""
    return met.evaluate_logloss(score_sparse(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area, average precision and accuracy of the model's classification scores."""
    return met.classification_metrics(score_sparse(spark, tables_dir))


def loss_gradients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-loss gradients per usable queued example and parameter it touches."""
    return sc.loss_gradients(queue_usable(spark, tables_dir), table(spark, tables_dir, "fm_model"), "squared", 0.01)


def loss_gradients_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic-loss gradients (class: label >= 3.5) per usable queued example and parameter."""
    examples = queue_usable(spark, tables_dir).withColumn("y", met.class_of("label"))
    return sc.loss_gradients(examples, table(spark, tables_dir, "fm_model"), "logistic", 0.01)


# DuckDB SQL. ``usable`` holds validated examples; ``qscore`` their scores.
SCORE_CTES_SQL = """
qfeat AS (
  SELECT example_id, unnest(list_concat(pos, [-1])) AS f, unnest(list_concat(val, [1.0])) AS x FROM usable
),
qsum AS (
  SELECT q.example_id, coalesce(sum(m.w * q.x), 0) AS lin,
    coalesce(sum(m.v[1] * q.x), 0) AS s1, coalesce(sum(m.v[1] * m.v[1] * q.x * q.x), 0) AS q1,
    coalesce(sum(m.v[2] * q.x), 0) AS s2, coalesce(sum(m.v[2] * m.v[2] * q.x * q.x), 0) AS q2,
    coalesce(sum(m.v[3] * q.x), 0) AS s3, coalesce(sum(m.v[3] * m.v[3] * q.x * q.x), 0) AS q3,
    coalesce(sum(m.v[4] * q.x), 0) AS s4, coalesce(sum(m.v[4] * m.v[4] * q.x * q.x), 0) AS q4,
    coalesce(sum(m.v[5] * q.x), 0) AS s5, coalesce(sum(m.v[5] * m.v[5] * q.x * q.x), 0) AS q5
  FROM qfeat q LEFT JOIN fm_model m ON m.feature_id = q.f
  GROUP BY q.example_id
),
qscore AS (
  SELECT u.example_id, u.label,
    s.lin + 0.5 * (s.s1 * s.s1 - s.q1 + s.s2 * s.s2 - s.q2 + s.s3 * s.s3 - s.q3
                   + s.s4 * s.s4 - s.q4 + s.s5 * s.s5 - s.q5) AS score
  FROM usable u JOIN qsum s ON s.example_id = u.example_id
)"""

# The validated queue.
QUEUE_CTES_SQL = "WITH " + PARSED_MOVIES_CTE_SQL + """,
nfeat AS (
  SELECT coalesce(max(f), -1) + 1 AS n FROM (
    SELECT unnest(pl) AS f FROM parsed_movies WHERE pl IS NOT NULL UNION ALL SELECT pos FROM users)
),
queue AS (
  SELECT example_id, label, pos, val FROM (
    SELECT *, row_number() OVER (PARTITION BY example_id) AS rn FROM live_examples) WHERE rn = 1
),
checked AS (
  SELECT example_id, label, pos, val,
    CASE WHEN label IS NULL OR NOT isfinite(label) THEN 'bad_label'
         WHEN pos IS NULL OR val IS NULL OR len(pos) <> len(val) THEN 'length_mismatch'
         WHEN len(list_distinct(pos)) <> len(pos) THEN 'repeated_position'
         WHEN list_min(pos) < 0 OR list_max(pos) >= nfeat.n OR list_has_any(pos, [NULL]) THEN 'out_of_range'
    END AS reason
  FROM queue, nfeat
),
usable AS (SELECT example_id, label, pos, val FROM checked WHERE reason IS NULL),""" + SCORE_CTES_SQL

VALIDATE_EXAMPLES_SQL = QUEUE_CTES_SQL + """
SELECT example_id, reason FROM checked"""

SIGNED_LABELS_SQL = """
SELECT example_id, label, CASE WHEN label = 0 THEN -1.0 ELSE 1.0 END AS signed_label
FROM (SELECT DISTINCT example_id, label FROM live_examples)"""

SCORE_SPARSE_SQL = QUEUE_CTES_SQL + """
SELECT example_id, label, score FROM qscore"""

PREDICT_PROBABILITY_SQL = QUEUE_CTES_SQL + """
SELECT example_id, score, CASE WHEN score >= 0 THEN 1 / (1 + exp(-score)) ELSE exp(score) / (1 + exp(score)) END
  AS probability FROM qscore"""

EVALUATE_MSE_SQL = QUEUE_CTES_SQL + """
SELECT count(*) AS n, avg((score - label) * (score - label)) AS mse FROM qscore"""

EVALUATE_LOGLOSS_SQL = QUEUE_CTES_SQL + """,
p AS (SELECT CASE WHEN label >= 3.5 THEN 1 ELSE -1 END AS y,
        least(greatest(CASE WHEN score >= 0 THEN 1 / (1 + exp(-score)) ELSE exp(score) / (1 + exp(score)) END,
                       1e-12), 1 - 1e-12) AS pc FROM qscore)
SELECT count(*) AS n, avg(CASE WHEN y > 0 THEN -ln(pc) ELSE -ln(1 - pc) END) AS logloss FROM p"""

CLASSIFICATION_METRICS_SQL = QUEUE_CTES_SQL + """,
lab AS (SELECT round(score, 10) AS score, label >= 3.5 AS pos FROM qscore),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q FROM lab),
per AS (SELECT score, count(*) FILTER (WHERE pos) AS np, count(*) FILTER (WHERE NOT pos) AS nn FROM lab GROUP BY score),
cum AS (SELECT *, sum(np) OVER (ORDER BY score DESC) AS tp, sum(nn) OVER (ORDER BY score DESC) AS fp FROM per),
agg AS (SELECT sum(np * ((SELECT q FROM tot) - fp + 0.5 * nn)) AS auc_num,
               sum((np / (SELECT p FROM tot)) * (tp / (tp + fp))) AS ap FROM cum)
SELECT (SELECT n FROM tot) AS n,
  CASE WHEN (SELECT p FROM tot) > 0 AND (SELECT q FROM tot) > 0
       THEN (SELECT auc_num FROM agg) / ((SELECT p FROM tot) * (SELECT q FROM tot)) END AS auc,
  CASE WHEN (SELECT p FROM tot) > 0 AND (SELECT q FROM tot) > 0 THEN (SELECT ap FROM agg) END AS average_precision,
  (SELECT avg(CASE WHEN (score >= 0) = pos THEN 1.0 ELSE 0.0 END) FROM lab) AS accuracy"""

LOSS_GRADIENTS_SQL = QUEUE_CTES_SQL + """,
g AS (SELECT q.example_id, 2 * (q.score - q.label) AS g, [s.s1, s.s2, s.s3, s.s4, s.s5] AS S
      FROM qscore q JOIN qsum s ON s.example_id = q.example_id),
feat AS (SELECT f.example_id, f.f, f.x, coalesce(m.w, 0) AS w, coalesce(m.v, [0.0, 0.0, 0.0, 0.0, 0.0]) AS v
         FROM qfeat f LEFT JOIN fm_model m ON m.feature_id = f.f)
SELECT feat.example_id, feat.f AS feature_id,
  CASE WHEN feat.f = -1 THEN g.g + 0.01 * feat.w ELSE g.g * feat.x + 0.01 * feat.w END AS dw,
  CASE WHEN feat.f = -1 THEN [0.0, 0.0, 0.0, 0.0, 0.0]
       ELSE list_transform(range(1, 6), lambda i: g.g * feat.x * (g.S[i] - feat.v[i] * feat.x) + 0.01 * feat.v[i]) END AS dv
FROM feat JOIN g ON g.example_id = feat.example_id"""

LOG_CTES_SQL = "WITH " + PARSED_MOVIES_CTE_SQL + """,
nfeat AS (
  SELECT coalesce(max(f), -1) + 1 AS n FROM (
    SELECT unnest(pl) AS f FROM parsed_movies WHERE pl IS NOT NULL UNION ALL SELECT pos FROM users)
),
log AS (
  SELECT event_id, user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM ratings) WHERE rn = 1
),
assembled AS (
  SELECT l.event_id, l.rating AS label, list_concat(pm.pl, [u.pos]) AS pos, list_concat(pm.vl, [u.val]) AS val
  FROM log l JOIN parsed_movies pm ON pm.movie_id = l.movie_id JOIN users u ON u.user_id = l.user_id
  WHERE pm.pl IS NOT NULL AND pm.vl IS NOT NULL
),
built AS (
  SELECT event_id AS example_id, label,
    list_transform(list_grade_up(pos), lambda i: pos[i]) AS pos,
    list_transform(list_grade_up(pos), lambda i: val[i]) AS val
  FROM assembled, nfeat
  WHERE isfinite(label) AND len(pos) = len(val) AND len(list_distinct(pos)) = len(pos)
    AND len(list_filter(pos, lambda p: p IS NULL)) = 0 AND list_min(pos) >= 0 AND list_max(pos) < nfeat.n
),
usable AS (SELECT example_id, label, pos, val FROM built),""" + SCORE_CTES_SQL

ASSEMBLE_FEATURES_SQL = LOG_CTES_SQL + """
SELECT event_id, label, pos, val FROM assembled"""

BUILD_EXAMPLES_SQL = LOG_CTES_SQL + """
SELECT example_id, label, pos, val FROM built"""

SCORE_RATING_LOG_SQL = LOG_CTES_SQL + """
SELECT example_id, label, score FROM qscore"""

EVALUATE_MODEL_ON_LOG_SQL = LOG_CTES_SQL + """
SELECT count(*) AS n, avg((score - label) * (score - label)) AS mse FROM qscore"""

SCORE_DENSE_SQL = """
WITH d AS (
  SELECT vec_id, ((label % 2) + 2) % 2 AS label, CAST(embedding AS DOUBLE[]) AS x,
         embedding IS NULL OR len(list_filter(embedding, lambda e: e IS NULL)) > 0 AS bad
  FROM embeddings
),
f AS (
  SELECT vec_id, unnest(list_concat(range(0, len(x)), [-1])) AS fid, unnest(list_concat(x, [1.0])) AS x
  FROM d WHERE NOT bad
),
s AS (
  SELECT f.vec_id, coalesce(sum(m.w * f.x), 0) AS lin,
    coalesce(sum(m.v[1] * f.x), 0) AS s1, coalesce(sum(m.v[1] * m.v[1] * f.x * f.x), 0) AS q1,
    coalesce(sum(m.v[2] * f.x), 0) AS s2, coalesce(sum(m.v[2] * m.v[2] * f.x * f.x), 0) AS q2,
    coalesce(sum(m.v[3] * f.x), 0) AS s3, coalesce(sum(m.v[3] * m.v[3] * f.x * f.x), 0) AS q3,
    coalesce(sum(m.v[4] * f.x), 0) AS s4, coalesce(sum(m.v[4] * m.v[4] * f.x * f.x), 0) AS q4,
    coalesce(sum(m.v[5] * f.x), 0) AS s5, coalesce(sum(m.v[5] * m.v[5] * f.x * f.x), 0) AS q5
  FROM f LEFT JOIN fm_model m ON m.feature_id = f.fid AND f.x <> 0
  GROUP BY f.vec_id
)
SELECT d.vec_id, d.label,
  CASE WHEN d.bad THEN NULL ELSE s.lin + 0.5 * (s.s1 * s.s1 - s.q1 + s.s2 * s.s2 - s.q2 + s.s3 * s.s3 - s.q3
                                              + s.s4 * s.s4 - s.q4 + s.s5 * s.s5 - s.q5) END AS score
FROM d LEFT JOIN s ON s.vec_id = d.vec_id"""

ITEM_PARTIAL_SCORES_SQL = "WITH " + PARSED_MOVIES_CTE_SQL + """,
cand AS (
  SELECT movie_id, pl, vl FROM parsed_movies
  WHERE imdb_score > 5 AND NOT isnan(imdb_score) AND pl IS NOT NULL AND vl IS NOT NULL
    AND len(pl) = len(vl) AND len(list_distinct(pl)) = len(pl)
),
ifeat AS (SELECT movie_id, unnest(list_concat(pl, [-1])) AS f, unnest(list_concat(vl, [1.0])) AS x FROM cand),
isum AS (
  SELECT c.movie_id, coalesce(sum(m.w * i.x), 0) AS lin,
    coalesce(sum(m.v[1] * i.x), 0) AS s1, coalesce(sum(m.v[1] * m.v[1] * i.x * i.x), 0) AS q1,
    coalesce(sum(m.v[2] * i.x), 0) AS s2, coalesce(sum(m.v[2] * m.v[2] * i.x * i.x), 0) AS q2,
    coalesce(sum(m.v[3] * i.x), 0) AS s3, coalesce(sum(m.v[3] * m.v[3] * i.x * i.x), 0) AS q3,
    coalesce(sum(m.v[4] * i.x), 0) AS s4, coalesce(sum(m.v[4] * m.v[4] * i.x * i.x), 0) AS q4,
    coalesce(sum(m.v[5] * i.x), 0) AS s5, coalesce(sum(m.v[5] * m.v[5] * i.x * i.x), 0) AS q5
  FROM cand c LEFT JOIN ifeat i ON i.movie_id = c.movie_id LEFT JOIN fm_model m ON m.feature_id = i.f
  GROUP BY c.movie_id
)
SELECT movie_id, lin + 0.5 * (s1 * s1 - q1 + s2 * s2 - q2 + s3 * s3 - q3 + s4 * s4 - q4 + s5 * s5 - q5) AS phi,
       [s1, s2, s3, s4, s5] AS s
FROM isum"""

LOSS_GRADIENTS_LOGISTIC_SQL = QUEUE_CTES_SQL + """,
g AS (SELECT q.example_id, CASE WHEN q.label >= 3.5 THEN 1.0 ELSE -1.0 END AS y, q.score,
        [s.s1, s.s2, s.s3, s.s4, s.s5] AS S
      FROM qscore q JOIN qsum s ON s.example_id = q.example_id),
gg AS (SELECT example_id, S, -y * (CASE WHEN -y * score >= 0 THEN 1 / (1 + exp(y * score))
                                        ELSE exp(-y * score) / (1 + exp(-y * score)) END) AS g FROM g),
feat AS (SELECT f.example_id, f.f, f.x, coalesce(m.w, 0) AS w, coalesce(m.v, [0.0, 0.0, 0.0, 0.0, 0.0]) AS v
         FROM qfeat f LEFT JOIN fm_model m ON m.feature_id = f.f)
SELECT feat.example_id, feat.f AS feature_id,
  CASE WHEN feat.f = -1 THEN gg.g + 0.01 * feat.w ELSE gg.g * feat.x + 0.01 * feat.w END AS dw,
  CASE WHEN feat.f = -1 THEN [0.0, 0.0, 0.0, 0.0, 0.0]
       ELSE list_transform(range(1, 6), lambda i: gg.g * feat.x * (gg.S[i] - feat.v[i] * feat.x) + 0.01 * feat.v[i]) END AS dv
FROM feat JOIN gg ON gg.example_id = feat.example_id"""
