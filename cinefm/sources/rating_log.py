"""The rating log as a base table plus committed append batches.

Each accepted batch is written under its own folder, then committed by
batch id. Appending a batch id that is already committed adds nothing, so
a replayed batch cannot duplicate log rows. Existing rows are never
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinefm.session import attempt_path
from cinefm.sources.commits import committed_batch, read_commits, write_commit
from cinefm.sources.tables import RATINGS

KIND = "ratings"


def append_ratings(batch: DataFrame, root: str, batch_id) -> bool:
    """Write a batch of log rows under ``batch_id`` and commit it; False if it was already there."""
    spark = batch.sparkSession
    if committed_batch(spark, root, KIND, batch_id) is not None:
        return False
    version = len(read_commits(spark, root, KIND)) + 1
    path = attempt_path(root, f"batch={batch_id}")
    batch.select(*[f.name for f in RATINGS.fields]).write.parquet(path)
    write_commit(spark, root, KIND, version, batch_id, path)
    return True


def read_log(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    """The base log plus every committed batch, as stored (repeats kept)."""
    paths = [c["path"] for c in read_commits(spark, root, KIND)]
    out = base.select(*[f.name for f in RATINGS.fields]) if base is not None else spark.createDataFrame([], RATINGS)
    if paths:
        out = out.unionByName(spark.read.schema(RATINGS).parquet(*paths))
    return out
