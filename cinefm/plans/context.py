"""Inputs shared by several jobs: stored tables and the current batch's derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefm.operators.ingest import IngestResult, ingest_batch
from cinefm.session import attempt_path, new_work_dir
from cinefm.sources.commits import read_commits, write_commit
from cinefm.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, read with its declared schema."""
    return read_table(spark, tables_dir, name)


def publish(df: DataFrame, name: str, batch_id: str = "batch", root: str | None = None,
            note: str | None = None) -> DataFrame:
    """Write ``df`` as the next committed version of table ``name`` and return it read back.

    The version folder is written first and the commit marker last, so
    readers of the latest committed version never see a partial table.
    """
    spark = df.sparkSession
    root = root or new_work_dir(spark, name)
    version = len(read_commits(spark, root, name)) + 1
    path = attempt_path(f"{root}/{name}", f"v={version:06d}")
    df.write.parquet(path)
    write_commit(spark, root, name, version, batch_id, path, note=note)
    return spark.read.parquet(path)


def ingest(spark: SparkSession, tables_dir: str) -> IngestResult:
    """Rating ingest over the whole ``rating_events`` table as one batch."""
    return ingest_batch(table(spark, tables_dir, "rating_events"), table(spark, tables_dir, "users"),
                        table(spark, tables_dir, "movies"))


def existing_pending_users(result: IngestResult) -> DataFrame:
    """Accounts that existed before the batch and rated something in it: (user_id, feature_id, x)."""
    return (result.accepted.where(~F.col("new_user"))
            .select("user_id", F.col("upos").alias("feature_id"), F.col("uval").alias("x"))
            .dropDuplicates(["user_id"]))


def seen_with_batch(ratings: DataFrame, result: IngestResult) -> DataFrame:
    """(user_id, movie_id) rows rated in the log or in the batch's accepted submissions (repeats kept)."""
    return (ratings.select("user_id", "movie_id")
            .unionByName(result.accepted.select("user_id", "movie_id")))


# DuckDB SQL that states rating ingest over the same tables, as WITH-clauses
# for the SQL of other jobs. ``accepted`` has one row per accepted
# submission; ``reasoned`` has every distinct submission with its reason.
ASCII_WS_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

INGEST_CTES_SQL = f"""
ev AS (
  SELECT event_id, ts, received_at, user_name, movie_title, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM rating_events)
  WHERE rn = 1
),
mtitle AS (
  SELECT m.title, m.movie_id, m.pos, m.val FROM movies m
  JOIN (SELECT title, min(movie_id) AS movie_id FROM movies WHERE title IS NOT NULL GROUP BY title) t
    ON t.movie_id = m.movie_id
),
uname AS (
  SELECT u.name, u.user_id, u.pos, u.val FROM users u
  JOIN (SELECT name, min(user_id) AS user_id FROM users WHERE name IS NOT NULL GROUP BY name) t
    ON t.user_id = u.user_id
),
parsed AS (
  SELECT ev.*, trim(rating, {ASCII_WS_SQL}) AS rtxt FROM ev
),
checked AS (
  SELECT p.event_id, p.ts, p.received_at, p.user_name, p.movie_title, p.rating,
    CASE WHEN regexp_full_match(p.rtxt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(p.rtxt AS DOUBLE)) THEN TRY_CAST(p.rtxt AS DOUBLE) END AS rating_value,
    mt.movie_id, mt.pos AS mpos, mt.val AS mval, un.user_id AS known_id, un.pos AS upos, un.val AS uval
  FROM parsed p
  LEFT JOIN mtitle mt ON mt.title = p.movie_title
  LEFT JOIN uname un ON un.name = p.user_name
),
reasoned AS (
  SELECT *,
    CASE WHEN user_name IS NULL OR trim(user_name, {ASCII_WS_SQL}) = '' THEN 'missing_user'
         WHEN rating_value IS NULL THEN 'bad_rating'
         WHEN movie_id IS NULL THEN 'unknown_title' END AS reason
  FROM checked
),
nfeat AS (
  SELECT coalesce(max(f), -1) + 1 AS n FROM (
    SELECT TRY_CAST(unnest(string_split_regex(trim(pos), ' +')) AS BIGINT) AS f
    FROM movies WHERE pos IS NOT NULL AND trim(pos) <> ''
    UNION ALL SELECT pos FROM users)
),
newnames AS (
  SELECT user_name, (SELECT n FROM nfeat) + row_number() OVER (ORDER BY received_at, event_id) - 1 AS new_id
  FROM (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY received_at, event_id) AS rn
        FROM reasoned WHERE reason IS NULL AND known_id IS NULL)
  WHERE rn = 1
),
accepted AS (
  SELECT r.event_id, coalesce(r.known_id, nn.new_id) AS user_id, r.movie_id, r.rating_value AS rating,
         r.ts, r.received_at, r.known_id IS NULL AS new_user, r.mpos, r.mval,
         coalesce(r.upos, nn.new_id) AS upos, coalesce(r.uval, 1.0) AS uval
  FROM reasoned r LEFT JOIN newnames nn ON nn.user_name = r.user_name
  WHERE r.reason IS NULL
)"""

# Parsed feature lists of the movies (strings split on runs of spaces).
PARSED_MOVIES_CTE_SQL = """
parsed_movies AS (
  SELECT movie_id, imdb_score,
    CASE WHEN pos IS NULL THEN NULL WHEN trim(pos) = '' THEN []::BIGINT[]
         ELSE list_transform(string_split_regex(trim(pos), ' +'), lambda x: TRY_CAST(x AS BIGINT)) END AS pl,
    CASE WHEN val IS NULL THEN NULL WHEN trim(val) = '' THEN []::DOUBLE[]
         ELSE list_transform(string_split_regex(trim(val), ' +'), lambda x: TRY_CAST(x AS DOUBLE)) END AS vl
  FROM movies
)"""
