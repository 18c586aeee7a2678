"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinefm.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once and read back.

    Later steps, retries after a lost executor included, read the files and
    never repeat the work behind them.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
