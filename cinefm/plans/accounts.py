"""Upkeep of accounts: removal of what deleted ones left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefm.plans.context import table
from cinefm.session import new_work_dir
from cinefm.sources.state_store import StateStore
from cinefm.sources.tables import SCHEMAS, table_path

#: The stores that hold traces of an account besides the accounts table.
TRACES = ("ratings", "live_examples", "rec_lists", "fm_model")


def purge(store: StateStore, users: DataFrame, batch_id: str) -> DataFrame:
    """Remove every trace of accounts without a row in ``users`` from all stores in one commit; return a report per account.

    A deleted account is a ``user_id`` of the log or the lists that has no account.
    Its user feature has the same id. All other rows stay, exact repeats included.
    A batch id that is committed changes nothing and reports nothing.
    """
    spark, head = store.spark, store.head()
    ratings, examples, lists, model = (store.read(name, head) for name in TRACES)
    owner = F.col("user_id").isNotNull()
    deleted = (ratings.select("user_id").unionByName(lists.select("user_id")).where(owner).distinct()
               .join(users.select("user_id"), "user_id", "left_anti"))
    held = examples.select("example_id", "pos", F.explode(F.array_distinct("pos")).alias("user_id")).join(deleted, "user_id")
    traces = [ratings.select("user_id", F.lit("log").alias("trace")).join(deleted, "user_id"), held.select("user_id", F.lit("queue").alias("trace")),
              lists.select("user_id", F.lit("list").alias("trace")).join(deleted, "user_id"),
              model.select(F.col("feature_id").alias("user_id"), F.lit("model").alias("trace")).join(deleted, "user_id")]
    rows = traces[0]
    for more in traces[1:]:
        rows = rows.unionByName(more)
    report = rows.groupBy("user_id").agg(
        F.count_if(F.col("trace") == "log").alias("log_rows"), F.count_if(F.col("trace") == "queue").alias("queue_rows"),
        (F.count_if(F.col("trace") == "list") > 0).alias("had_list"), (F.count_if(F.col("trace") == "model") > 0).alias("had_model_row"))
    folder = new_work_dir(spark, "purged")
    report.write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    if report.isEmpty():
        return report
    gone = report.select("user_id")
    # Queue rows may repeat or lack an id, so they are told apart by id and features together.
    bad = held.select(F.col("example_id").alias("_id"), F.col("pos").alias("_pos")).distinct()
    committed = store.commit(batch_id, replace={
        "ratings": ratings.join(gone, "user_id", "left_anti"),
        "live_examples": examples.join(bad, F.col("example_id").eqNullSafe(F.col("_id")) & (F.col("pos") == F.col("_pos")), "left_anti"),
        "rec_lists": lists.join(gone, "user_id", "left_anti"),
        "fm_model": model.join(gone.withColumnRenamed("user_id", "feature_id"), "feature_id", "left_anti"),
    })
    return report if committed else report.limit(0)


def open_traces(spark: SparkSession, root: str, tables_dir: str) -> StateStore:
    """A store under ``root`` that takes over the log, queue, lists and model of ``tables_dir`` where they lie."""
    store = StateStore(spark, root, {name: SCHEMAS[name] for name in TRACES})
    for name in TRACES:
        table(spark, tables_dir, name)  # checks the stored columns and types
    store.commit("start", add={name: table_path(tables_dir, name) for name in TRACES})
    return store


def purge_deleted_accounts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What deleted accounts had left behind; the cleaned log, queue, lists and model are published as one new version."""
    store = open_traces(spark, root or new_work_dir(spark, "accounts"), tables_dir)
    return purge(store, table(spark, tables_dir, "users"), "purge")


PURGE_DELETED_ACCOUNTS_SQL = """
WITH gone AS (
  SELECT user_id FROM (SELECT user_id FROM ratings UNION SELECT user_id FROM rec_lists)
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
)
SELECT user_id,
  (SELECT count(*) FROM ratings r WHERE r.user_id = g.user_id) AS log_rows,
  (SELECT count(*) FROM live_examples e WHERE list_contains(e.pos, g.user_id)) AS queue_rows,
  EXISTS (SELECT 1 FROM rec_lists l WHERE l.user_id = g.user_id) AS had_list,
  EXISTS (SELECT 1 FROM fm_model m WHERE m.feature_id = g.user_id) AS had_model_row
FROM gone g"""
