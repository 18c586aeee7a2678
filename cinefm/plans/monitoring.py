"""Monitoring jobs: list coverage, the rating log day by day, shard balance, model drift, and ratings that follow a display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefm.operators import monitoring as mon
from cinefm.operators import serving as srv
from cinefm.operators.asof import latest_before
from cinefm.operators.common import written
from cinefm.plans.context import INGEST_CTES_SQL, ingest, table
from cinefm.plans.serving import SERVE_RECOMMENDATIONS_SQL


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog movie, the number of stored lists that hold it."""
    return mon.recommendation_coverage(table(spark, tables_dir, "rec_lists"), table(spark, tables_dir, "movies"))


def daily_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the rating log: ratings, users, mean finite rating and off-scale ratings."""
    return mon.daily_rating_summary(table(spark, tables_dir, "ratings"))


def shard_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly the rating log's examples spread over the trainer's shards."""
    from cinefm.operators.training import shard_count
    from cinefm.plans.scoring import log_examples
    examples = log_examples(spark, tables_dir)
    return mon.shard_balance(examples, shard_count(examples.count()))


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each committed model version moved from the one before it, to catch runaway updates."""
    return mon.model_drift(table(spark, tables_dir, "model_commits"), table(spark, tables_dir, "model_rows"))


def ratings_after_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each new rating, the recommendation page that last showed its movie to that user before."""
    result = ingest(spark, tables_dir)
    names = result.checked.select("event_id", "user_name")
    ratings = written(result.accepted.select("event_id", "movie_id", "rating", F.col("ts").alias("shown_at")).join(names, "event_id"), "named-ratings")
    # Only pages shown to someone who submitted a rating can have led to one.
    requests = table(spark, tables_dir, "web_requests").join(ratings.select("user_name").distinct(), "user_name", "left_semi")
    shown = srv.serve_recommendations(requests, table(spark, tables_dir, "users"), table(spark, tables_dir, "rec_lists"), table(spark, tables_dir, "movies"))
    displays = shown.select("request_id", "movie_id", "source").join(requests.select("request_id", "user_name", F.col("ts").alias("shown_at")), "request_id")
    found = latest_before(ratings, displays, ["user_name", "movie_id"], "shown_at", "request_id").where(F.col("found").isNotNull())
    return found.select("event_id", "movie_id", "rating", "found.request_id", "found.source", "found.shown_at")


RECOMMENDATION_COVERAGE_SQL = """
WITH counts AS (
  SELECT movie_id, count(*) AS n_lists FROM (
    SELECT DISTINCT user_id, unnest(rec) AS movie_id FROM rec_lists) GROUP BY movie_id
)
SELECT m.movie_id, m.title, coalesce(m.imdb_score > 5 AND NOT isnan(m.imdb_score), false) AS eligible,
       coalesce(c.n_lists, 0) AS n_lists
FROM movies m LEFT JOIN counts c ON c.movie_id = m.movie_id"""

DAILY_RATING_SUMMARY_SQL = """
WITH log AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM ratings) WHERE rn = 1
)
SELECT CAST(ts AS DATE) AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(CASE WHEN isfinite(rating) THEN rating END) AS mean_rating,
       count(*) FILTER (WHERE NOT (isfinite(rating) AND rating >= 0.5 AND rating <= 5
                                   AND rating * 2 = floor(rating * 2))) AS n_off_scale
FROM log GROUP BY CAST(ts AS DATE)"""

MODEL_DRIFT_SQL = """
WITH known AS (SELECT version, n_item_features, lag(version) OVER (ORDER BY version) AS previous FROM model_commits),
latest AS (
  SELECT k.*, r.feature_id, r.w, sqrt(list_sum(list_transform(r.v, lambda x: x * x))) AS norm,
    isfinite(r.w) AND len(list_filter(r.v, lambda x: NOT isfinite(x))) = 0 AS ok
  FROM (SELECT *, row_number() OVER (PARTITION BY version, feature_id ORDER BY row_id DESC) AS rn FROM model_rows) r
  JOIN known k ON k.version = r.version WHERE rn = 1
),
pairs AS (
  SELECT n.version, CASE WHEN n.feature_id = -1 THEN 'intercept' WHEN n.feature_id < n.n_item_features THEN 'item' ELSE 'user' END AS kind,
    o.feature_id IS NULL AS is_new, n.ok, CASE WHEN n.ok AND o.ok THEN n.w - o.w END AS dw, CASE WHEN n.ok AND o.ok THEN n.norm - o.norm END AS dn
  FROM latest n LEFT JOIN latest o ON o.version = n.previous AND o.feature_id = n.feature_id
)
SELECT version, kind, count(*) AS features, count(*) FILTER (is_new) AS added, count(*) FILTER (NOT ok) AS non_finite,
  sqrt(avg(dw * dw)) AS w_rms, max(abs(dw)) AS w_max, sqrt(avg(dn * dn)) AS norm_rms, max(abs(dn)) AS norm_max
FROM pairs GROUP BY version, kind"""

RATINGS_AFTER_DISPLAY_SQL = "WITH " + INGEST_CTES_SQL + f""",
shown AS (
  SELECT s.request_id, s.movie_id, s.source, q.user_name, q.ts AS shown_at
  FROM ({SERVE_RECOMMENDATIONS_SQL}) s JOIN web_requests q ON q.request_id = s.request_id
)
SELECT event_id, movie_id, rating, request_id, source, shown_at FROM (
  SELECT a.event_id, a.movie_id, a.rating, s.request_id, s.source, s.shown_at,
    row_number() OVER (PARTITION BY a.event_id ORDER BY s.shown_at DESC, s.request_id DESC) AS rn
  FROM accepted a JOIN ev ON ev.event_id = a.event_id
  JOIN shown s ON s.user_name = ev.user_name AND s.movie_id = a.movie_id AND s.shown_at <= a.ts)
WHERE rn = 1"""
