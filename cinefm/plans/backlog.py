"""Rating ingest over a lasting store: every batch starts from what the earlier ones left behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinefm.operators import ingest as ing
from cinefm.operators.features import n_features_value
from cinefm.plans.context import INGEST_CTES_SQL, table
from cinefm.session import new_work_dir
from cinefm.sources.state_store import StateStore
from cinefm.sources.tables import EXAMPLES, RATING_EVENTS, RATINGS, USERS, table_path


def _longs(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.LongType()) for name in names])


#: Tables of the store. ``seen`` has each pair once, ``handled`` the ids of all submissions so far, ``pending`` the users to refresh.
STORE_TABLES = {
    "users": USERS,
    "ratings": RATINGS,
    "examples": EXAMPLES,
    "seen": _longs("user_id", "movie_id"),
    "pending": _longs("user_id", "feature_id"),
    "handled": _longs("event_id"),
    "rejects": T.StructType([T.StructField("event_id", T.LongType()),
                             *[T.StructField(name, T.StringType()) for name in ("user_name", "movie_title", "rating", "reason")]]),
}


def open_store(spark: SparkSession, root: str, tables_dir: str) -> StateStore:
    """The ingest store under ``root``; a new one takes over the accounts and the rating log of ``tables_dir``.

    The two tables stay where they are. Only the seen pairs are written anew.
    """
    store = StateStore(spark, root, STORE_TABLES)
    if store.head().version == 0:
        users, ratings = table(spark, tables_dir, "users"), table(spark, tables_dir, "ratings")
        store.commit("start", add={"users": table_path(tables_dir, "users"), "ratings": table_path(tables_dir, "ratings"),
                                   "seen": ratings.select("user_id", "movie_id").distinct()},
                     facts={"next_feature": n_features_value(table(spark, tables_dir, "movies"), users)})
    return store


def ingest_into(store: StateStore, events: DataFrame, movies: DataFrame, batch_id: str) -> bool:
    """Ingest one batch of submissions against the store and commit all it changes; False if the batch is committed already.

    Submissions that an earlier batch handled are left out. Names that an earlier
    batch registered are known accounts here.
    """
    head = store.begin(batch_id)
    if head is None:
        return False
    fresh = events.dropDuplicates(["event_id"]).join(store.read("handled", head), "event_id", "left_anti")
    result = ing.ingest_batch(fresh, store.read("users", head), movies, head.facts["next_feature"])
    submissions, accepted = result.checked.agg(F.count(F.lit(1)), F.count_if(F.col("reason").isNull())).first()
    new_users = result.new_users.count()
    pairs = result.accepted.select("user_id", "movie_id").distinct()
    return store.commit(batch_id, add={
        "users": result.new_users,
        "ratings": result.log_rows(),
        "examples": ing.queue_examples(result.accepted),
        "seen": pairs.join(store.read("seen", head), ["user_id", "movie_id"], "left_anti"),
        "pending": ing.pending_users(result.accepted),
        "handled": result.checked.select("event_id"),
        "rejects": result.rejects,
    }, facts={"submissions": submissions, "accepted": accepted, "new_users": new_users,
              "next_feature": head.facts["next_feature"] + new_users}, head=head)


def batch_report(store: StateStore) -> DataFrame:
    """One row per ingested batch: what came in, and the size of the store after it."""
    def total(name: str) -> Column:
        return F.aggregate(F.col("parts")[name]["rows"], F.lit(0).cast("bigint"), lambda sum, rows: sum + rows)

    fact = F.col("facts")
    return store.versions().where(F.col("batch_id") != "start").select(
        F.col("batch_id").cast("timestamp_ntz").alias("batch"), fact["submissions"].alias("submissions"), fact["accepted"].alias("accepted"),
        (fact["submissions"] - fact["accepted"]).alias("rejected"), fact["new_users"].alias("new_users"), total("users").alias("users_total"),
        total("ratings").alias("log_total"), total("seen").alias("seen_total"), fact["next_feature"].alias("next_feature"))


def ingest_backlog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Work off all submissions hour by hour, in order of arrival, over one lasting store.

    With ``root``, a stopped run goes on after its last committed hour.
    """
    store = open_store(spark, root or new_work_dir(spark, "backlog"), tables_dir)
    movies = table(spark, tables_dir, "movies")
    hour = F.date_trunc("hour", F.col("received_at")).cast("string")
    waiting = f"{new_work_dir(spark, 'waiting')}/events"
    table(spark, tables_dir, "rating_events").withColumn("hour", hour).write.partitionBy("hour").parquet(waiting)
    events = spark.read.schema(T.StructType([*RATING_EVENTS.fields, T.StructField("hour", T.StringType())])).parquet(waiting)
    for row in events.select("hour").distinct().orderBy("hour").toLocalIterator():
        ingest_into(store, events.where(F.col("hour") == row["hour"]).drop("hour"), movies, row["hour"])
    return batch_report(store)


INGEST_BACKLOG_SQL = "WITH " + INGEST_CTES_SQL + """,
hours AS (
  SELECT date_trunc('hour', received_at) AS batch, count(*) AS submissions, count(*) FILTER (reason IS NULL) AS accepted
  FROM reasoned GROUP BY 1
),
registered AS (
  SELECT date_trunc('hour', first_at) AS batch, count(*) AS new_users
  FROM (SELECT user_id, min(received_at) AS first_at FROM accepted WHERE new_user GROUP BY user_id) GROUP BY 1
),
new_pairs AS (
  SELECT date_trunc('hour', first_at) AS batch, count(*) AS pairs
  FROM (SELECT user_id, movie_id, min(received_at) AS first_at FROM accepted GROUP BY user_id, movie_id) a
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = a.user_id AND r.movie_id = a.movie_id) GROUP BY 1
)
SELECT batch, submissions, accepted, submissions - accepted AS rejected, coalesce(new_users, 0) AS new_users,
  (SELECT count(*) FROM users) + sum(coalesce(new_users, 0)) OVER (ORDER BY batch) AS users_total,
  (SELECT count(*) FROM ratings) + sum(accepted) OVER (ORDER BY batch) AS log_total,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings)) + sum(coalesce(pairs, 0)) OVER (ORDER BY batch) AS seen_total,
  (SELECT n FROM nfeat) + sum(coalesce(new_users, 0)) OVER (ORDER BY batch) AS next_feature
FROM hours LEFT JOIN registered USING (batch) LEFT JOIN new_pairs USING (batch)"""
