"""The daily update cycle, run once per micro-batch of rating submissions.

Each cycle: ingest the batch (rejects, new accounts, log rows, queued
examples); retrain the current model one round on the queue; publish the
model as a new version; score the catalog for the batch's users with the
new model; merge their lists into the stored ones; and commit the cycle last.
The model and the lists lie in the cycle's own folder, which its one marker
names. Readers find both through that marker, so they change together. A cycle
that fails before it leaves the previous model and lists current, its retry
starts from them again, and a redelivered batch whose cycle committed is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefm.operators import features as feat
from cinefm.operators import recommend as rec
from cinefm.operators import training as tr
from cinefm.plans.context import table
from cinefm.session import new_work_dir
from cinefm.sources import model_store as store
from cinefm.sources.tables import EXAMPLES, RATINGS, REC_LISTS, USERS, table_path
from cinefm.streaming.common import committed_folders, latest_folder, run_exactly_once, stream_source
from cinefm.streaming.ingest import carried_state, ingest_micro_batch


def current_lists(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """The lists of the latest committed cycle, or the stored lists before the first one."""
    folder = latest_folder(spark, root, "cycle")
    return spark.read.schema(REC_LISTS).parquet(f"{folder}/rec_lists") if folder else stored


def current_cycle_model(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """The model of the latest committed cycle, or the stored model before the first one."""
    folder = latest_folder(spark, root, "cycle")
    return store.current_model(spark, f"{folder}/model") if folder else stored


def run_cycle(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, root: str,
              tables: dict[str, DataFrame], seed: int = 42) -> None:
    """One daily cycle over ``batch``; outputs go below ``folder`` before the cycle commits."""
    movies, users, state = tables["movies"], tables["users"], carried_state(spark, root)
    is_first = state.before(batch_id).version == 0
    ingest_micro_batch(spark, batch, batch_id, users, movies, state, folder)
    accounts = users.select(*USERS.fieldNames()).unionByName(state.read("accounts"))
    # Retrain on the stored queue in the first cycle, then on each cycle's own examples.
    queue = spark.read.schema(EXAMPLES).parquet(f"{folder}/examples")
    if is_first:
        queue = queue.unionByName(tables["live_examples"])
    n_features = feat.n_features_value(movies, accounts)
    model = current_cycle_model(spark, root, tables["fm_model"])
    valid = feat.usable_examples(queue.where(F.col("pos").isNotNull()), None)
    trained = tr.retrain_incremental(valid, model, n_features, seed=0,
                                     checkpoint_dir=os.path.join(folder, "training"))
    # Without a usable example nothing is trained, but new accounts still need a row to be scored with.
    published = store.save_model(tr.grow_model(trained.model, n_features), f"{folder}/model", batch_id)
    pending = (spark.read.parquet(f"{folder}/pending").join(accounts.select("user_id", F.col("val").alias("x")),
                                                              "user_id"))
    items = rec.candidate_items(movies)
    seen = tables["ratings"].select(*RATINGS.fieldNames()).unionByName(state.read("ratings")).select("user_id", "movie_id")
    picks = rec.refresh_recommendations(pending.select("user_id", "feature_id", "x"), items, published, seen, seed=seed)
    picks.write.parquet(f"{folder}/picks")
    merged = rec.upsert_recommendations(current_lists(spark, root, tables["rec_lists"]), pending,
                                        spark.read.parquet(f"{folder}/picks"))
    lists = merged.groupBy("user_id").agg(F.collect_list("movie_id").alias("rec"))
    lists.write.parquet(f"{folder}/rec_lists")


def update_cycle_stream(spark: SparkSession, events_path: str, tables: dict[str, DataFrame], root: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Run a cycle for every available micro-batch; return the lists of the latest committed cycle."""
    def handle(batch: DataFrame, batch_id: int, folder: str) -> None:
        run_cycle(spark, batch, batch_id, folder, root, tables)

    run_exactly_once(stream_source(spark, events_path, tables["rating_events_schema"], files_per_batch),
                     root, "cycle", handle)
    return current_lists(spark, root, tables["rec_lists"])


def update_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily cycle over the day's submissions: the merged lists of the committed version.

    Returns one row per (user_id, movie_id) of the lists after the cycle,
    with the number of the cycle, from 1, whose model scored the lists.
    """
    from cinefm.sources.tables import RATING_EVENTS
    names = ["movies", "users", "ratings", "live_examples", "fm_model", "rec_lists"]
    tables = {n: table(spark, tables_dir, n) for n in names}
    tables["rating_events_schema"] = RATING_EVENTS
    root = new_work_dir(spark, "cycle")
    lists = update_cycle_stream(spark, table_path(tables_dir, "rating_events"), tables, root, files_per_batch=None)
    model_version = len(committed_folders(spark, root, "cycle"))
    return lists.select("user_id", F.explode("rec").alias("movie_id"),
                        F.lit(model_version).cast("bigint").alias("model_version"))
