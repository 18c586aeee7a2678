"""The training queue consumed as a stream, each example handed over exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinefm.operators.features import n_features_value, usable_examples
from cinefm.operators.training import retrain_incremental
from cinefm.plans.context import table
from cinefm.session import new_work_dir
from cinefm.sources import model_store as store
from cinefm.sources.commits import committed_batch, write_commit
from cinefm.sources.state_store import StateStore
from cinefm.sources.tables import EXAMPLES, table_path
from cinefm.streaming.common import read_committed, run_exactly_once, stream_source


#: The ids of all examples handed over so far.
HANDED = {"examples": T.StructType([T.StructField("example_id", T.LongType())])}


def consume_queue(spark: SparkSession, queue_path: str, root: str,
                  train: Callable[[DataFrame, int], None] | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Hand every queued example to ``train`` once; return every example handed over so far.

    Within a micro-batch repeated rows of one example_id count once; an
    example already handed over in an earlier micro-batch is not handed
    again. ``train(examples, batch_id)`` runs before the batch commits, so
    the offset only moves past examples whose training has committed. Training
    has its own marker per batch: if only the batch's marker is lost, the retry
    takes over the trained examples and does not train again.
    """
    def handle(batch: DataFrame, batch_id: int, folder: str) -> None:
        trained = committed_batch(spark, root, "training", batch_id)
        if trained is not None:
            spark.read.schema(EXAMPLES).parquet(f"{trained['path']}/examples").write.parquet(f"{folder}/examples")
            return
        # The store merges small parts, so this reads few files however many batches came before.
        handed = StateStore(spark, f"{root}/_handed", HANDED)
        seen = handed.read("examples", handed.before(batch_id))
        fresh = batch.dropDuplicates(["example_id"]).join(seen, "example_id", "left_anti")
        fresh.write.parquet(f"{folder}/examples")
        handed.commit(str(batch_id), add={"examples": f"{folder}/examples"})
        if train is not None:
            train(spark.read.parquet(f"{folder}/examples"), batch_id)
        write_commit(spark, root, "training", batch_id, str(batch_id), folder)

    run_exactly_once(stream_source(spark, queue_path, EXAMPLES, files_per_batch), root, "queue", handle)
    return read_committed(spark, root, "queue", "examples", EXAMPLES)


def model_trainer(spark: SparkSession, model: DataFrame, n_features: int, root: str) -> Callable[[DataFrame, int], None]:
    """A trainer for :func:`consume_queue`: one warm-started round per batch, published under ``root`` by batch id.

    A batch whose model is published already is not trained on again.
    """
    def train(examples: DataFrame, batch_id: int) -> None:
        if committed_batch(spark, root, store.KIND, batch_id) is not None:
            return
        head = store.current_version(spark, root)
        start = spark.read.parquet(head["path"]) if head else model
        fit = retrain_incremental(usable_examples(examples, None), start, n_features)
        store.save_model(fit.model, root, batch_id)

    return train


def consume_new_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every queued example handed once to the incremental trainer, read as a stream with a checkpoint."""
    root = new_work_dir(spark, "queue_stream")
    n_features = n_features_value(table(spark, tables_dir, "movies"), table(spark, tables_dir, "users"))
    train = model_trainer(spark, table(spark, tables_dir, "fm_model"), n_features, f"{root}/models")
    return consume_queue(spark, table_path(tables_dir, "live_examples"), root, train, files_per_batch=None)


# DuckDB SQL: every distinct queued example, as stored.
CONSUME_NEW_RATINGS_SQL = """
SELECT example_id, label, pos, val FROM (
  SELECT *, row_number() OVER (PARTITION BY example_id) AS rn FROM live_examples) WHERE rn = 1"""
