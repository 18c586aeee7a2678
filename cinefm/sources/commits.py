"""Commit markers for folders written by Spark.

A writer puts its data under a fresh folder, then appends one marker row
to ``<root>/_commits``. Readers trust only committed folders, so a failure
between the data and the marker leaves the previous state current, and a
retried writer skips work whose marker already exists. Markers are plain
JSON files appended through Spark, so this works on any file system the
cluster uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "kind string, version bigint, batch_id string, path string, k int, n_features bigint, note string"


def commit_dir(root: str) -> str:
    return os.path.join(root, "_commits")


def _commits(spark: SparkSession, root: str, kind: str | None) -> DataFrame:
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).json(commit_dir(root))
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return rows if kind is None else rows.where(F.col("kind") == kind)


def read_commits(spark: SparkSession, root: str, kind: str | None = None) -> list[dict]:
    """All markers under ``root`` (optionally of one kind), oldest version first."""
    return sorted((r.asDict() for r in _commits(spark, root, kind).collect()), key=lambda r: (r["version"] or 0))


def latest_commit(spark: SparkSession, root: str, kind: str) -> dict | None:
    """The marker of a kind with the highest version."""
    newest = _commits(spark, root, kind).agg(F.max_by(F.struct("*"), "version").alias("m")).first()["m"]
    return newest and newest.asDict()


def write_commit(spark: SparkSession, root: str, kind: str, version: int, batch_id: str | None, path: str,
                 k: int | None = None, n_features: int | None = None, note: str | None = None) -> None:
    """Append one marker; call only after the data under ``path`` is completely written."""
    row = [(kind, int(version), None if batch_id is None else str(batch_id), path, k, n_features, note)]
    spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(commit_dir(root))


def committed_batch(spark: SparkSession, root: str, kind: str, batch_id) -> dict | None:
    """The marker of ``batch_id``, if that batch was already committed."""
    found = _commits(spark, root, kind).where(F.col("batch_id") == F.lit(str(batch_id))).first()
    return found and found.asDict()
