"""Catalog jobs: eligibility, feature lists, cards, one-hot encoding, titles, feature count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinefm.operators import features as feat
from cinefm.operators import recommend as rec
from cinefm.operators import serving as srv
from cinefm.plans.context import PARSED_MOVIES_CTE_SQL, table
from cinefm.sources.tables import read_collection as read_catalog
from cinefm.sources.tables import table_path


def eligible_items(spark: SparkSession, tables_dir: str, min_score: float = 5.0) -> DataFrame:
    """Catalog movies scoring strictly above ``min_score``."""
    return rec.eligible_items(table(spark, tables_dir, "movies"), min_score).select("movie_id", "title", "imdb_score")


def parse_feature_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's feature strings as arrays of ids and values."""
    return feat.parse_feature_lists(table(spark, tables_dir, "movies"))


def item_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display columns of every movie."""
    return srv.item_cards(table(spark, tables_dir, "movies"))


def encode_item_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot numbering of movie attributes and each movie's features."""
    return feat.encode_item_features(table(spark, tables_dir, "movies"))


def feature_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the feature space, item block size and account count."""
    return feat.feature_count(table(spark, tables_dir, "movies"), table(spark, tables_dir, "users"))


def title_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles for the rating form, with their rank in byte order."""
    return srv.title_list(table(spark, tables_dir, "movies"))


def read_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog read with its declared schema (string or array feature lists)."""
    return read_catalog(spark, table_path(tables_dir, "movies"))


def missing_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature ids in use that the stored model lacks, with where they are used."""
    return feat.missing_model_features(table(spark, tables_dir, "movies"), table(spark, tables_dir, "users"),
                                       table(spark, tables_dir, "live_examples"), table(spark, tables_dir, "fm_model"))


ELIGIBLE_ITEMS_SQL = """
SELECT movie_id, title, imdb_score FROM movies WHERE imdb_score > 5 AND NOT isnan(imdb_score)"""

PARSE_FEATURE_LISTS_SQL = "WITH " + PARSED_MOVIES_CTE_SQL + """
SELECT movie_id, pl AS pos, vl AS val FROM parsed_movies"""

ITEM_CARDS_SQL = """
SELECT movie_id, title, genres, director_name, actor_1_name AS actor1_name, actor_2_name AS actor2_name,
       country, imdb_score FROM movies"""

ITEM_TOKENS_CTES_SQL = """
tokens AS (
  SELECT DISTINCT movie_id, field, token FROM (
    SELECT movie_id, 'item' AS field, CAST(movie_id AS VARCHAR) AS token FROM movies
    UNION ALL SELECT movie_id, 'director', director_name FROM movies
    UNION ALL SELECT movie_id, 'actor_1', actor_1_name FROM movies
    UNION ALL SELECT movie_id, 'actor_2', actor_2_name FROM movies
    UNION ALL SELECT movie_id, 'country', country FROM movies
    UNION ALL SELECT movie_id, 'genre', unnest(string_split(genres, '|')) FROM movies WHERE genres IS NOT NULL)
  WHERE token IS NOT NULL AND NOT (field = 'genre' AND token = '')
),
vocabulary AS (
  SELECT field, token, row_number() OVER (ORDER BY encode(field), encode(token)) - 1 AS feature_id
  FROM (SELECT DISTINCT field, token FROM tokens)
)"""

ENCODE_ITEM_FEATURES_SQL = "WITH " + ITEM_TOKENS_CTES_SQL + """
SELECT t.movie_id, t.field, t.token, v.feature_id, 1.0 AS x
FROM tokens t JOIN vocabulary v ON v.field = t.field AND v.token = t.token"""

FEATURE_COUNT_SQL = "WITH " + PARSED_MOVIES_CTE_SQL + """,
ids AS (SELECT unnest(pl) AS f, true AS is_item FROM parsed_movies WHERE pl IS NOT NULL
        UNION ALL SELECT pos, false FROM users)
SELECT CAST(coalesce(max(f), -1) + 1 AS BIGINT) AS n_features,
       CAST(coalesce(max(f) FILTER (WHERE is_item), -1) + 1 AS BIGINT) AS n_item_features,
       CAST(count(*) FILTER (WHERE NOT is_item) AS BIGINT) AS n_users
FROM ids"""

TITLE_LIST_SQL = """
SELECT title, row_number() OVER (ORDER BY encode(title)) AS ordinal
FROM (SELECT DISTINCT title FROM movies WHERE title IS NOT NULL)"""

READ_COLLECTION_SQL = """
SELECT movie_id, title, genres, director_name, actor_1_name, actor_2_name, country, imdb_score, pos, val
FROM movies"""

MISSING_MODEL_FEATURES_SQL = "WITH " + PARSED_MOVIES_CTE_SQL + """,
used AS (
  SELECT unnest(pl) AS feature_id, 1 AS src FROM parsed_movies WHERE pl IS NOT NULL
  UNION ALL SELECT pos, 2 FROM users
  UNION ALL SELECT unnest(pos), 4 FROM live_examples
),
flags AS (SELECT feature_id, bit_or(src) AS src FROM used
          WHERE feature_id IS NOT NULL AND feature_id <> -1 GROUP BY feature_id)
SELECT feature_id, (src & 1) > 0 AS in_movies, (src & 2) > 0 AS in_users, (src & 4) > 0 AS in_queue
FROM flags WHERE feature_id NOT IN (SELECT feature_id FROM fm_model)"""
