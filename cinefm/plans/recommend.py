"""Recommendation refresh jobs: candidates, top k, seen filter, draw, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefm.operators import recommend as rec
from cinefm.operators.serving import CARD_COLUMNS, item_cards
from cinefm.plans.context import (INGEST_CTES_SQL, PARSED_MOVIES_CTE_SQL, existing_pending_users, ingest, publish,
                                  seen_with_batch, table)
from cinefm.session import new_work_dir
from cinefm.sources.tables import table_path


def top_k_per_user(spark: SparkSession, tables_dir: str, k: int = 350) -> DataFrame:
    """The k best-scoring eligible movies per pending user, ties to the lower movie id."""
    users = existing_pending_users(ingest(spark, tables_dir))
    items = rec.candidate_items(table(spark, tables_dir, "movies"))
    return rec.top_k_per_user(users, items, table(spark, tables_dir, "fm_model"), k)


def exclude_seen(spark: SparkSession, tables_dir: str, k: int = 350) -> DataFrame:
    """The top-k pool of each pending user without movies the user already rated."""
    result = ingest(spark, tables_dir)
    users = existing_pending_users(result)
    items = rec.candidate_items(table(spark, tables_dir, "movies"))
    ranked = rec.top_k_per_user(users, items, table(spark, tables_dir, "fm_model"), k)
    seen = seen_with_batch(table(spark, tables_dir, "ratings"), result)
    return rec.exclude_seen(ranked, seen, users)


def sample_pool(spark: SparkSession, tables_dir: str, n: int = 40, seed: int = 42) -> DataFrame:
    """n seeded draws per user from the unseen pool."""
    return rec.sample_pool(exclude_seen(spark, tables_dir), n, seed).select("user_id", "movie_id", "score")


def _refresh(spark: SparkSession, tables_dir: str, users: DataFrame, result) -> DataFrame:
    items = rec.candidate_items(table(spark, tables_dir, "movies"))
    seen = seen_with_batch(table(spark, tables_dir, "ratings"), result)
    return rec.refresh_recommendations(users, items, table(spark, tables_dir, "fm_model"), seen)


def publish_lists(spark: SparkSession, tables_dir: str, pending: DataFrame, picks: DataFrame) -> DataFrame:
    """Write the new picks as a version, then the stored lists merged with them as the next one.

    The merged version records the model it was scored with. Returns the
    picks as written.
    """
    root = new_work_dir(spark, "rec_lists")
    written = publish(picks, "picks", root=root)
    merged = rec.upsert_recommendations(table(spark, tables_dir, "rec_lists"), pending, written)
    publish(merged, "rec_lists", root=root, note=table_path(tables_dir, "fm_model"))
    return written


def refresh_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 fresh picks per user who rated something in this batch, published and upserted."""
    result = ingest(spark, tables_dir)
    pending = existing_pending_users(result)
    return publish_lists(spark, tables_dir, pending, _refresh(spark, tables_dir, pending, result))


def all_queued_users(spark: SparkSession, tables_dir: str, result) -> DataFrame:
    """Every account that appears in the log or in the batch's accepted submissions."""
    users = table(spark, tables_dir, "users")
    ever = (table(spark, tables_dir, "ratings").select("user_id")
            .unionByName(result.accepted.where(~F.col("new_user")).select("user_id")).distinct())
    return users.join(ever, "user_id", "left_semi").select("user_id", F.col("pos").alias("feature_id"),
                                                            F.col("val").alias("x"))


def refresh_recommendations_all_queued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 fresh picks for every account ever queued, as a full daily refresh does."""
    result = ingest(spark, tables_dir)
    return _refresh(spark, tables_dir, all_queued_users(spark, tables_dir, result), result)


def refresh_lists_with_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refreshed picks with the display columns of each movie."""
    picks = refresh_recommendations(spark, tables_dir)
    cards = item_cards(table(spark, tables_dir, "movies"))
    return picks.join(cards, "movie_id").select("user_id", "movie_id", "score", *CARD_COLUMNS)


def upsert_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lists merged with this batch's refresh: refreshed users replaced whole."""
    result = ingest(spark, tables_dir)
    pending = existing_pending_users(result)
    picks = _refresh(spark, tables_dir, pending, result)
    merged = rec.upsert_recommendations(table(spark, tables_dir, "rec_lists"), pending, picks)
    return publish(merged, "rec_lists", note=table_path(tables_dir, "fm_model"))


# DuckDB SQL for the refresh chain. Scores are computed directly from the
# definition over the movie's features plus the user's, not by the split.
CANDIDATE_SCORES_CTES_SQL = """
cand AS (
  SELECT movie_id, pl, vl FROM parsed_movies
  WHERE imdb_score > 5 AND NOT isnan(imdb_score) AND pl IS NOT NULL AND vl IS NOT NULL
    AND len(pl) = len(vl) AND len(list_distinct(pl)) = len(pl)
),
ifeat AS (SELECT movie_id, unnest(pl) AS f, unnest(vl) AS x FROM cand),
isum AS (
  SELECT c.movie_id,
    coalesce(sum(m.w * i.x), 0) AS lin,
    coalesce(sum(m.v[1] * i.x), 0) AS s1, coalesce(sum(m.v[1] * m.v[1] * i.x * i.x), 0) AS q1,
    coalesce(sum(m.v[2] * i.x), 0) AS s2, coalesce(sum(m.v[2] * m.v[2] * i.x * i.x), 0) AS q2,
    coalesce(sum(m.v[3] * i.x), 0) AS s3, coalesce(sum(m.v[3] * m.v[3] * i.x * i.x), 0) AS q3,
    coalesce(sum(m.v[4] * i.x), 0) AS s4, coalesce(sum(m.v[4] * m.v[4] * i.x * i.x), 0) AS q4,
    coalesce(sum(m.v[5] * i.x), 0) AS s5, coalesce(sum(m.v[5] * m.v[5] * i.x * i.x), 0) AS q5
  FROM cand c LEFT JOIN ifeat i ON i.movie_id = c.movie_id LEFT JOIN fm_model m ON m.feature_id = i.f
  GROUP BY c.movie_id
),
w0 AS (SELECT coalesce((SELECT w FROM fm_model WHERE feature_id = -1), 0) AS w0),
pu AS (
  SELECT p.user_id, p.upos AS feature_id, p.uval AS xu, coalesce(m.w, 0) AS wu,
         coalesce(m.v, [0.0, 0.0, 0.0, 0.0, 0.0]) AS vu
  FROM pend p LEFT JOIN fm_model m ON m.feature_id = p.upos
),
scored AS (
  SELECT pu.user_id, s.movie_id,
    (SELECT w0 FROM w0) + s.lin + pu.wu * pu.xu + 0.5 * (
        (s.s1 + pu.vu[1] * pu.xu) ** 2 - s.q1 - (pu.vu[1] * pu.xu) ** 2
      + (s.s2 + pu.vu[2] * pu.xu) ** 2 - s.q2 - (pu.vu[2] * pu.xu) ** 2
      + (s.s3 + pu.vu[3] * pu.xu) ** 2 - s.q3 - (pu.vu[3] * pu.xu) ** 2
      + (s.s4 + pu.vu[4] * pu.xu) ** 2 - s.q4 - (pu.vu[4] * pu.xu) ** 2
      + (s.s5 + pu.vu[5] * pu.xu) ** 2 - s.q5 - (pu.vu[5] * pu.xu) ** 2) AS score
  FROM pu CROSS JOIN isum s
),
ranked AS (
  SELECT user_id, movie_id, score, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rnk FROM scored)
  WHERE rnk <= 350
),
seen AS (
  SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM accepted
),
pool AS (
  SELECT r.* FROM ranked r
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = r.user_id AND s.movie_id = r.movie_id)
),
picks AS (
  SELECT user_id, movie_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
      ('0x' || substr(md5('42:pool:' || user_id || ':' || movie_id), 1, 13))::BIGINT, movie_id) AS draw
    FROM pool)
  WHERE draw <= 40
)"""

PENDING_EXISTING_CTE_SQL = """
pend AS (SELECT DISTINCT user_id, upos, uval FROM accepted WHERE NOT new_user)"""

PENDING_ALL_QUEUED_CTE_SQL = """
pend AS (
  SELECT u.user_id, u.pos AS upos, u.val AS uval FROM users u
  WHERE u.user_id IN (SELECT user_id FROM ratings UNION SELECT user_id FROM accepted WHERE NOT new_user)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)

TOP_K_PER_USER_SQL = _with(INGEST_CTES_SQL, PARSED_MOVIES_CTE_SQL, PENDING_EXISTING_CTE_SQL, CANDIDATE_SCORES_CTES_SQL) + """
SELECT user_id, movie_id, score, rank FROM ranked"""

EXCLUDE_SEEN_SQL = _with(INGEST_CTES_SQL, PARSED_MOVIES_CTE_SQL, PENDING_EXISTING_CTE_SQL, CANDIDATE_SCORES_CTES_SQL) + """
SELECT user_id, movie_id, score, rank FROM pool"""

SAMPLE_POOL_SQL = _with(INGEST_CTES_SQL, PARSED_MOVIES_CTE_SQL, PENDING_EXISTING_CTE_SQL, CANDIDATE_SCORES_CTES_SQL) + """
SELECT user_id, movie_id, score FROM picks"""

REFRESH_RECOMMENDATIONS_SQL = SAMPLE_POOL_SQL

REFRESH_ALL_QUEUED_SQL = _with(INGEST_CTES_SQL, PARSED_MOVIES_CTE_SQL, PENDING_ALL_QUEUED_CTE_SQL, CANDIDATE_SCORES_CTES_SQL) + """
SELECT user_id, movie_id, score FROM picks"""

REFRESH_LISTS_WITH_CARDS_SQL = _with(INGEST_CTES_SQL, PARSED_MOVIES_CTE_SQL, PENDING_EXISTING_CTE_SQL, CANDIDATE_SCORES_CTES_SQL) + """
SELECT p.user_id, p.movie_id, p.score, m.title, m.genres, m.director_name, m.actor_1_name AS actor1_name,
       m.actor_2_name AS actor2_name, m.country, m.imdb_score
FROM picks p JOIN movies m ON m.movie_id = p.movie_id"""

UPSERT_RECOMMENDATIONS_SQL = _with(INGEST_CTES_SQL, PARSED_MOVIES_CTE_SQL, PENDING_EXISTING_CTE_SQL, CANDIDATE_SCORES_CTES_SQL) + """
SELECT user_id, unnest(rec) AS movie_id FROM rec_lists WHERE user_id NOT IN (SELECT user_id FROM pend)
UNION ALL
SELECT user_id, movie_id FROM picks"""
