"""Rating ingest over a stream of submissions, one micro-batch at a time.

State carried between micro-batches lives in a store beside the batch folders:
the event ids already handled (accepted or rejected), the accounts registered so
far and their ratings. The store merges small parts, so a micro-batch reads few
files however many came before it. A name new to the accounts gets its id in the first
micro-batch holding an accepted submission for it, continuing from the
feature count as it stands after earlier micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinefm.operators import ingest as ing
from cinefm.operators.features import n_features_value
from cinefm.plans.context import table
from cinefm.session import new_work_dir
from cinefm.sources.state_store import StateStore
from cinefm.sources.tables import RATING_EVENTS, RATINGS, USERS, table_path
from cinefm.streaming.common import read_committed, run_exactly_once, stream_source

ACCEPTED_SCHEMA = ("event_id bigint, user_id bigint, movie_id bigint, rating double, ts timestamp_ntz, "
                   "new_user boolean")


#: What micro-batches hand on to later ones.
CARRIED = {"handled": T.StructType([T.StructField("event_id", T.LongType())]), "accounts": USERS, "ratings": RATINGS}


def carried_state(spark: SparkSession, root: str) -> StateStore:
    """The state of the stream whose outputs lie under ``root``."""
    return StateStore(spark, f"{root}/_state", CARRIED)


def ingest_micro_batch(spark: SparkSession, batch: DataFrame, batch_id: int, users: DataFrame, movies: DataFrame, state: StateStore,
                       folder: str) -> None:
    """Ingest one micro-batch against the state that the earlier ones left, and hand on its own.

    A retry starts from the same state as the failed attempt and comes to the same rows.
    """
    head = state.before(batch_id)
    fresh = batch.dropDuplicates(["event_id"]).join(state.read("handled", head), "event_id", "left_anti")
    fresh.write.parquet(f"{folder}/events")
    events = spark.read.schema(RATING_EVENTS).parquet(f"{folder}/events")
    accounts = users.select(*USERS.fieldNames()).unionByName(state.read("accounts", head))
    result = ing.ingest_batch(events, accounts, movies, n_features_value(movies, accounts))
    result.rejects.write.parquet(f"{folder}/rejects")
    result.new_users.write.parquet(f"{folder}/new_users")
    result.accepted.select("event_id", "user_id", "movie_id", "rating", "ts", "new_user") \
        .write.parquet(f"{folder}/accepted")
    result.log_rows().write.parquet(f"{folder}/ratings")
    ing.queue_examples(result.accepted).write.parquet(f"{folder}/examples")
    ing.pending_users(result.accepted).write.parquet(f"{folder}/pending")
    state.commit(str(batch_id), add={"handled": f"{folder}/events", "accounts": f"{folder}/new_users", "ratings": f"{folder}/ratings"})


def ingest_stream(spark: SparkSession, events_path: str, users: DataFrame, movies: DataFrame, root: str,
                  files_per_batch: int | None = 1) -> DataFrame:
    """Run ingest over every available micro-batch; return all accepted rows so far."""
    def handle(batch: DataFrame, batch_id: int, folder: str) -> None:
        ingest_micro_batch(spark, batch, batch_id, users, movies, carried_state(spark, root), folder)

    run_exactly_once(stream_source(spark, events_path, RATING_EVENTS, files_per_batch), root, "ingest", handle)
    return read_committed(spark, root, "ingest", "accepted", ACCEPTED_SCHEMA)


def ingest_ratings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted log rows of rating ingest run continuously over the submissions."""
    return ingest_stream(spark, table_path(tables_dir, "rating_events"), table(spark, tables_dir, "users"),
                         table(spark, tables_dir, "movies"), new_work_dir(spark, "ingest_stream"), files_per_batch=None)


def registered_users(spark: SparkSession, root: str) -> DataFrame:
    """Accounts registered by the committed micro-batches under ``root``."""
    return read_committed(spark, root, "ingest", "new_users", "name string, user_id bigint, pos bigint, val double")
