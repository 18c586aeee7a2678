"""A lasting store: tables that one batch updates together and the next batch reads.

Every commit writes its rows to new folders (parts) and then one marker that
lists the parts of all tables. Readers follow the newest marker, so they see a
batch's changes to every table or to none. A batch id that is committed is
skipped. There is one writer at a time.

A table gains one part per commit. When enough parts of one size class have
piled up, the commit merges them into one part of the next class. A table thus
has few parts however many batches it took, and a row is rewritten only a few
times. Folders are never changed or removed; parts that no marker of interest
names may be cleared by the operator.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cinefm.session import attempt_path

MARKER = ("version bigint, batch_id string, facts map<string,bigint>, "
          "parts map<string,array<struct<path:string,class:int,rows:bigint>>>")
#: Parts of one size class that are merged into one.
MERGE = 8


class StateStore:
    """The tables under ``root``, each with the schema declared for it in ``schemas``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark, self.root, self.schemas = spark, root, schemas

    def versions(self) -> DataFrame:
        """All markers: version, batch_id, the facts recorded with it, and the parts of every table."""
        try:
            return self.spark.read.schema(MARKER).json(os.path.join(self.root, "_versions"))
        except AnalysisException:
            return self.spark.createDataFrame([], MARKER)

    def head(self) -> Row:
        """The newest marker; before the first commit one of version 0 without parts."""
        return self.begin(None)

    def begin(self, batch_id: str | None) -> Row | None:
        """The newest marker, for a batch to start from; None if that batch is committed already."""
        newest = F.max_by(F.struct("version", "batch_id", "facts", "parts"), "version").alias("head")
        found = self.versions().agg(newest, F.max(F.col("batch_id") == F.lit(batch_id)).alias("done")).first()
        return None if found["done"] else found["head"] or Row(version=0, batch_id=None, facts={}, parts={})

    def before(self, batch_id: str) -> Row:
        """The newest marker of any other batch: what a retry of this batch starts from, whether or not it was committed."""
        others = self.versions().where(F.col("batch_id") != F.lit(str(batch_id)))
        newest = others.agg(F.max_by(F.struct("version", "batch_id", "facts", "parts"), "version").alias("head")).first()["head"]
        return newest or Row(version=0, batch_id=None, facts={}, parts={})

    def read(self, name: str, head: Row | None = None) -> DataFrame:
        """A table as the newest version, or the given one, has it."""
        return self._read(name, [part["path"] for part in (head or self.head()).parts.get(name) or []])

    def rows(self, name: str, head: Row | None = None) -> int:
        """Rows of a table, from the markers alone."""
        return sum(part["rows"] for part in (head or self.head()).parts.get(name) or [])

    def commit(self, batch_id: str, add: dict[str, DataFrame | str] | None = None, replace: dict[str, DataFrame] | None = None,
               facts: dict[str, int] | None = None, head: Row | None = None) -> bool:
        """Append rows to some tables and replace others whole, in one step; False if the batch is committed already.

        A path instead of a DataFrame takes over a folder of rows that lies there
        already. ``facts`` are numbers kept with the version; earlier ones stay
        until they are set again. ``head`` is what :meth:`begin` returned for this
        batch, if it was called.
        """
        head = head or self.begin(str(batch_id))
        if head is None:
            return False
        parts = {name: [tuple(part) for part in found or []] for name, found in head.parts.items()}

        def written(name: str, rows: DataFrame | str) -> tuple[str, int, int]:
            return (rows, 0, self._read(name, [rows]).count()) if isinstance(rows, str) else self._write(name, rows, 0)

        # The tables of a small batch are small jobs, which keep a cluster busy only together.
        with ThreadPoolExecutor(max_workers=8) as pool:
            replaced = {name: pool.submit(written, name, rows) for name, rows in (replace or {}).items()}
            added = {name: pool.submit(written, name, rows) for name, rows in (add or {}).items()}
        parts |= {name: [part.result()] for name, part in replaced.items()}
        parts |= {name: self._merged(name, [*parts.get(name, []), part.result()]) for name, part in added.items()}
        marker = [(head.version + 1, str(batch_id), {**head.facts, **(facts or {})}, parts)]
        self.spark.createDataFrame(marker, MARKER).coalesce(1).write.mode("append").json(os.path.join(self.root, "_versions"))
        return True

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = self.schemas[name]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame, size_class: int) -> tuple[str, int, int]:
        path, counted = attempt_path(self.root, name), Observation()
        rows.select(*self.schemas[name].fieldNames()).observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return path, size_class, counted.get["rows"]

    def _merged(self, name: str, parts: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """``parts`` with each full size class rewritten as one part. A table's first part, its bulk, is never rewritten."""
        first, rest = parts[:1], parts[1:]
        size_class = 0
        while len(same := [part for part in rest if part[1] == size_class]) >= MERGE:
            rest = [part for part in rest if part[1] != size_class]
            size_class += 1
            rest.append(self._write(name, self._read(name, [path for path, _, _ in same]), size_class))
        return first + rest
