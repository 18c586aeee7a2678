"""Helpers shared by operators: numbering and running sums without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefm.session import checkpoint_root, new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to the shared folder and read back.

    Spark then knows how large it really is: joins with it broadcast it if it is
    small and shuffle it if it is not. Nothing behind it runs again.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that a task compares when copies are dropped, about.
ROWS_PER_TASK = 1_000_000


def without_copies(df: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``; a larger table is dealt to more tasks, not to larger ones."""
    parts = -(-df.count() // ROWS_PER_TASK)
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(parts, key)
    return df.dropDuplicates([key])


def _order_cols(order: list) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c) for c in order]


def with_sequence(df: DataFrame, order: list, name: str, start: Column | int = 0,
                  partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... (plus ``start``) in the total order given, without gaps.

    A global window would run in one task. Instead the rows are range
    partitioned on the order keys and sorted inside each partition; the row's
    position in its partition plus the row count of all earlier partitions is
    its number. The partitioned frame is checkpointed to the shared folder so
    both passes see the same partitioning, also after an executor is lost.
    The order must be total (end it with a unique key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order)
    parted = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    checkpoint_root(spark)
    parted = parted.checkpoint(eager=True)
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: the offsets table is bounded by the partition count.
    return (parted.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + start_col).cast("bigint"))
            .drop("_pid", "_mono", "_off"))


def with_running_sums(df: DataFrame, order_col: str, sum_cols: list[str],
                      partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over all rows up to and including this one.

    The order column must be unique. Uses the same range-partition and
    prefix-offset scheme as :func:`with_sequence`, so no step runs in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    parted = (df.repartitionByRange(n, F.col(order_col))
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    totals = parted.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                      for c in sum_cols])
    out = parted
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(within))
    out = out.join(F.broadcast(offsets), "_pid")
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"cum_{c}") + F.col(f"_o_{c}"))
    return out.drop("_pid", *[f"_o_{c}" for c in sum_cols])
