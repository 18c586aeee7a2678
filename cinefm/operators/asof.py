"""As-of join: for each event, the latest earlier row with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefm.session import checkpoint_root


def latest_before(events: DataFrame, states: DataFrame, on: list[str], time: str, tie: str) -> DataFrame:
    """Each row of ``events`` with ``found``: all columns of the state with the same ``on`` and the latest ``time`` not after its own.

    Of several states at that time, the one with the largest ``tie`` counts.
    ``found`` is null where there is none, and for rows with a null key or time.

    Events and states are sorted together by key and time and dealt out by range,
    so the rows of one busy key may lie in many tasks. Each task looks back within
    its own rows; the last state that a key had in earlier tasks is handed on.
    """
    key, order = F.struct(*on), ["key", "time", "is_event", "tie"]
    usable = F.col(time).isNotNull()
    for name in on:
        usable = usable & F.col(name).isNotNull()

    def rows(df: DataFrame, is_event: bool, tie_of, state, event) -> DataFrame:
        return df.select(key.alias("key"), F.col(time).alias("time"), F.lit(is_event).alias("is_event"), tie_of.alias("tie"), state.alias("state"),
                         event.alias("event"))

    state, event = F.struct(*states.columns), F.struct(*events.columns)
    no_state = F.lit(None).cast(states.select(state.alias("s")).schema["s"].dataType)
    no_event = F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType)
    tie_type = states.schema[tie].dataType
    both = rows(states.where(usable), False, F.col(tie), state, no_event).unionByName(
        rows(events.where(usable), True, F.lit(None).cast(tie_type), no_state, event))
    checkpoint_root(events.sparkSession)
    # Written once, so that every later step sees the same rows in the same ranges.
    dealt = both.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    in_order = Window.partitionBy("part", "key").orderBy("time", "is_event", "tie")
    looked = dealt.withColumn("own", F.last("state", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # One row per task for the last key of its range: only that key can go on in the next one.
    ends = dealt.groupBy("part").agg(F.max("key").alias("key"))
    left = (dealt.where(F.col("state").isNotNull()).join(ends, ["part", "key"]).groupBy("part", "key")
            .agg(F.max_by("state", F.struct("time", "tie")).alias("state")))
    starts = dealt.groupBy("part").agg(F.min("key").alias("key"))
    handed = (starts.alias("s").join(left.alias("l"), (F.col("s.key") == F.col("l.key")) & (F.col("l.part") < F.col("s.part")))
              .groupBy("s.part", "s.key").agg(F.max_by("l.state", "l.part").alias("handed")))
    found = looked.where("is_event").join(handed, ["part", "key"], "left").select("event.*", F.coalesce("own", "handed").alias("found"))
    return found.unionByName(events.where(~F.coalesce(usable, F.lit(False))).select("*", no_state.alias("found")))
