"""Rating ingest jobs over the whole ``rating_events`` table as one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinefm.operators import ingest as ing
from cinefm.plans.context import INGEST_CTES_SQL, ingest, publish, table
from cinefm.session import attempt_path, new_work_dir
from cinefm.sources.commits import write_commit
from cinefm.sources.rating_log import append_ratings as append_batch
from cinefm.sources.rating_log import read_log


def parse_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct submissions with their rating read as a finite number, or marked bad."""
    return ing.parse_rating_events(table(spark, tables_dir, "rating_events"))


def write_batch_outputs(spark: SparkSession, result: ing.IngestResult, batch_id: str, root: str | None = None,
                        seen: DataFrame | None = None) -> str:
    """Write an ingest batch's tables under one folder and commit them by batch id.

    Rejects go to ``rejects``, new accounts to ``new_users``, accepted log
    rows to ``ratings``, queue rows to ``examples``, pending users to
    ``pending``. The folder is committed after every table is written.
    """
    root = root or new_work_dir(spark, "ingest")
    base = attempt_path(root, f"batch={batch_id}")
    result.rejects.write.parquet(f"{base}/rejects")
    result.new_users.write.parquet(f"{base}/new_users")
    result.log_rows().write.parquet(f"{base}/ratings")
    ing.queue_examples(result.accepted).write.parquet(f"{base}/examples")
    ing.pending_users(result.accepted).write.parquet(f"{base}/pending")
    if seen is not None:
        ing.update_seen_items(seen, result.accepted.select("user_id", "movie_id")) \
            .write.parquet(f"{base}/seen")
    write_commit(spark, root, "ingest", 1, batch_id, base)
    return base


def quarantine_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejects table of ingest: each unusable submission with its first reason.

    Writes the rejects of the batch to the shared folder and returns them as written.
    """
    result = ingest(spark, tables_dir)
    root = new_work_dir(spark, "quarantine")
    result.rejects.write.parquet(f"{root}/rejects")
    write_commit(spark, root, "rejects", 1, "batch", f"{root}/rejects")
    return spark.read.parquet(f"{root}/rejects")


def resolve_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submitted name with its account, by exact name and lowest id."""
    return ing.resolve_users(table(spark, tables_dir, "rating_events"), table(spark, tables_dir, "users"))


def resolve_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submitted title with its movie, by exact title and lowest id."""
    return ing.resolve_items(table(spark, tables_dir, "rating_events"), table(spark, tables_dir, "movies"))


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New accounts of the batch, numbered from the feature count in arrival order.

    The accounts table is published as a new version holding every stored
    account unchanged plus the new ones.
    """
    new_users = ingest(spark, tables_dir).new_users
    accounts = table(spark, tables_dir, "users").unionByName(new_users.select("user_id", "name", "pos", "val"))
    published = publish(accounts, "users")
    return published.join(new_users.select("name", "user_id"), ["name", "user_id"], "left_semi") \
        .select("name", "user_id", "pos", "val")


def ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted log rows of the batch, with all ingest outputs written and committed."""
    result = ingest(spark, tables_dir)
    seen = ing.seen_items(table(spark, tables_dir, "ratings"))
    base = write_batch_outputs(spark, result, "batch", seen=seen)
    accepted = result.accepted.select("event_id", "user_id", "movie_id", "rating", "ts", "new_user")
    return accepted.join(spark.read.parquet(f"{base}/ratings").select("event_id"), "event_id", "left_semi")


def pending_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users who rated something in this batch, new accounts included."""
    return ing.pending_users(ingest(spark, tables_dir).accepted)


def seen_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted set of movies each user has rated."""
    return ing.seen_items(table(spark, tables_dir, "ratings"))


def update_seen_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored seen sets merged with the batch's accepted ratings, written as a new version."""
    stored = ing.seen_items(table(spark, tables_dir, "ratings"))
    merged = ing.update_seen_items(stored, ingest(spark, tables_dir).accepted.select("user_id", "movie_id"))
    root = new_work_dir(spark, "seen")
    path = f"{root}/v=000001"
    merged.write.parquet(path)
    write_commit(spark, root, "seen", 1, "batch", path)
    return spark.read.parquet(path)


def queue_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training examples that ingest appends to the queue, one per accepted submission.

    The rows are appended to the queue as a committed batch and returned as written.
    """
    return publish(ing.queue_examples(ingest(spark, tables_dir).accepted), "queue")


def assign_daily_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily 12:00 cycle each submission belongs to, by arrival time."""
    return ing.assign_daily_batch(table(spark, tables_dir, "rating_events"))


def append_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating log after appending the batch's accepted rows; a replayed batch adds nothing."""
    root = new_work_dir(spark, "rating_log")
    rows = ingest(spark, tables_dir).log_rows()
    append_batch(rows, root, "batch")
    append_batch(rows, root, "batch")
    return read_log(spark, root, table(spark, tables_dir, "ratings"))


PARSE_RATING_EVENTS_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT event_id, ts, user_name, movie_title, rating_value, rating_value IS NULL AS bad_rating FROM checked"""

QUARANTINE_RATING_EVENTS_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT event_id, user_name, movie_title, rating, reason FROM reasoned WHERE reason IS NOT NULL"""

RESOLVE_USERS_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT n.name, u.user_id, u.pos, u.val
FROM (SELECT DISTINCT user_name AS name FROM rating_events WHERE user_name IS NOT NULL) n
LEFT JOIN uname u ON u.name = n.name"""

RESOLVE_ITEMS_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT t.title, m.movie_id, m.pos, m.val
FROM (SELECT DISTINCT movie_title AS title FROM rating_events WHERE movie_title IS NOT NULL) t
LEFT JOIN mtitle m ON m.title = t.title"""

REGISTER_USERS_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT user_name AS name, new_id AS user_id, new_id AS pos, 1.0 AS val FROM newnames"""

INGEST_RATINGS_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT event_id, user_id, movie_id, rating, ts, new_user FROM accepted"""

PENDING_USERS_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT DISTINCT user_id, upos AS feature_id FROM accepted"""

SEEN_ITEMS_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS seen FROM ratings GROUP BY user_id"""

UPDATE_SEEN_ITEMS_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS seen FROM (
  SELECT user_id, movie_id FROM ratings UNION ALL SELECT user_id, movie_id FROM accepted)
GROUP BY user_id"""

QUEUE_EXAMPLES_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT event_id AS example_id, rating AS label,
  CASE WHEN mpos IS NULL OR mval IS NULL THEN NULL ELSE list_concat(
    CASE WHEN trim(mpos) = '' THEN []::BIGINT[]
         ELSE list_transform(string_split_regex(trim(mpos), ' +'), lambda x: TRY_CAST(x AS BIGINT)) END,
    [upos]) END AS pos,
  CASE WHEN mpos IS NULL OR mval IS NULL THEN NULL ELSE list_concat(
    CASE WHEN trim(mval) = '' THEN []::DOUBLE[]
         ELSE list_transform(string_split_regex(trim(mval), ' +'), lambda x: TRY_CAST(x AS DOUBLE)) END,
    [uval]) END AS val
FROM accepted"""

ASSIGN_DAILY_BATCH_SQL = """
SELECT event_id, received_at,
  CASE WHEN received_at <= CAST(CAST(received_at AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR
       THEN CAST(CAST(received_at AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR
       ELSE CAST(CAST(received_at AS DATE) AS TIMESTAMP) + INTERVAL 36 HOUR END AS cycle
FROM (SELECT DISTINCT event_id, received_at FROM rating_events)"""

APPEND_RATINGS_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT event_id, user_id, movie_id, rating, ts FROM ratings
UNION ALL
SELECT event_id, user_id, movie_id, rating, ts FROM accepted"""
