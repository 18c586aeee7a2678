"""A training mix: how many words to take from each document so that the sources reach given shares.

Each source gets a target in words. Whole passes over the source (epochs) come
first; the rest of the target is filled by a weighted sample without
replacement. Every document draws an exponential key that is smaller the better
its text is, and documents are taken in the order of their keys until the target
is reached. Everything here is Spark SQL; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefm.llm.line_cleaning import SPACES, line_is_good
from cinefm.llm.stored import stored
from cinefm.operators.common import with_running_sums

#: Weight of a document without a good line, against 1 for one that has only good lines.
LEAST_QUALITY = 0.1


def text_quality(text: Column) -> Column:
    """Sampling weight of a text: ``LEAST_QUALITY`` to 1, by the share of it in lines that read as prose."""
    good = F.length(F.array_join(F.filter(F.split(text, "\n"), line_is_good), "\n"))
    return F.coalesce(LEAST_QUALITY + (1 - LEAST_QUALITY) * good / F.nullif(F.length(text), F.lit(0)), F.lit(LEAST_QUALITY))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, epochs: int) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, ``number`` and ``begin``, the summed size of all sources numbered lower.

    All sources together get ``share`` times all words, by ``weight``, and none
    more than ``epochs`` times its size. What a source cannot take goes to the
    others by weight. A source without a weight gets nothing.

    The windows run in one task over one row per source.
    """
    size, weight, most = F.col("source_size"), F.col("weight"), F.col("source_size") * epochs
    known = weights.select(F.col("source").alias("_source"), F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    rows = sizes.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    # Sources fill up in the order of most / weight. The level is the target per weight if all sources before one are full and
    # it is not. It rises along the full sources and falls behind the first that is not, so the largest level is the right one.
    everywhere = Window.partitionBy()
    filling = everywhere.orderBy(weight == 0, most / F.nullif(weight, F.lit(0.0)), "source")
    before = F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum(size).over(everywhere) * share - before) / F.nullif(F.sum(weight).over(filling.rowsBetween(0, Window.unboundedFollowing)), F.lit(0.0))
    order = everywhere.orderBy(F.asc_nulls_last("source"))
    return rows.withColumn("level", level).select(
        "source", "source_size", F.least(most.cast("double"), F.coalesce(weight * F.max("level").over(everywhere), F.lit(0.0))).alias("target"),
        F.row_number().over(order).alias("number"),
        F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("begin"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, epochs: int = 2, seed: int = 0, quality: Column | None = None,
                keep: tuple[str, ...] = ("doc_id",), text: str = "text", source: str = "source") -> DataFrame:
    """The columns ``keep`` of every document with ``source``, ``size``, ``source_size``, ``target`` and ``taken``, all sizes in words.

    ``weights`` has one row (source, weight) per source; see ``source_targets``.
    ``taken`` is how many words the mix takes from the document: its whole size
    once per epoch, and again if the sample holds it. The last document of the
    sample gives only its first words, so that each source meets its target to
    the word. ``quality`` is each document's sampling weight and defaults to
    ``text_quality``.

    Draws depend on the seed, the first kept column and the text, so that reruns
    agree; equal rows may swap places. A null source is a source of its own. A
    null text has no words, and nothing is taken from it. ``keep`` must not hold
    the other names of the result.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACES), "")).cast("long")
    number = F.xxhash64(F.lit(seed), F.col(keep[0]), F.col(text))
    uniform = (F.shiftrightunsigned(number, 11) + 1) * 2.0**-53
    draw = -F.log(uniform) / F.greatest(text_quality(F.col(text)) if quality is None else quality, F.lit(1e-9))
    rows = stored(docs.select(F.struct(*keep).alias("kept"), F.col(source).alias("source"), words.alias("size"), draw.alias("draw"),
                              number.alias("tie")), "sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs), "targets")
    found = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    found = with_running_sums(found.withColumn("order", F.struct("number", "draw", "tie")), "order", ["size"])
    whole = F.floor(F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)))
    rest = F.round("target").cast("long") - whole * F.col("source_size")
    before = F.col("cum_size") - F.col("size") - F.col("begin")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return found.select("kept.*", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
