"""Monitoring tables for the recommender: list coverage, the daily rating profile, shard balance and model drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefm.operators.common import without_copies

def recommendation_coverage(rec_lists: DataFrame, movies: DataFrame, min_score: float = 5.0) -> DataFrame:
    """Per catalog movie: how many stored lists hold it, and whether it is eligible for lists at all.

    A movie in no list gets 0. Ids in lists but not in the catalog are not
    reported. Lists are at most a few dozen ids, and counts are combined
    map-side before the shuffle, so a popular movie is not a hot key.
    """
    counts = (rec_lists.select("user_id", F.explode(F.array_distinct("rec")).alias("movie_id"))
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lists")))
    score = F.col("imdb_score")
    eligible = score.isNotNull() & ~F.isnan(score) & (score > F.lit(min_score))
    return (movies.select("movie_id", "title", eligible.alias("eligible"))
            .join(counts, "movie_id", "left")
            .select("movie_id", "title", "eligible", F.coalesce("n_lists", F.lit(0)).cast("bigint").alias("n_lists")))


def daily_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per calendar day of ``ts``: distinct ratings, distinct users, mean finite rating, off-scale ratings.

    A rating is off scale when it is NaN, outside 0.5 to 5, or not a
    multiple of 0.5. Copies of one event count once.
    """
    r = F.col("rating")
    finite = ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    on_scale = finite & (r >= 0.5) & (r <= 5.0) & ((r * 2) == F.floor(r * 2))
    return (without_copies(ratings.select("event_id", "user_id", "rating", "ts"), "event_id")
            .groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.avg(F.when(finite, r)).alias("mean_rating"),
                 F.count(F.when(~on_scale, F.lit(1))).alias("n_off_scale")))


def shard_balance(examples: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Per training shard: examples, distinct features touched and the share of all examples.

    Shards are assigned as the trainer assigns them (a seeded hash of
    example_id), so this shows, before a fit, whether each shard fits one
    worker and how evenly the work spreads. Feature counts are distinct per
    shard, so a hot feature counts once in every shard that touches it. The
    examples are dealt by shard, so a task holds the features of its shards alone.
    """
    from cinefm.operators.training import assign_shards
    sharded = assign_shards(examples.select("example_id", "pos"), n_shards, seed).select("shard", "pos").repartitionById(n_shards, F.col("shard").cast("int"))
    sizes = sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("n_examples"))
    touched = (sharded.select("shard", F.explode("pos").alias("feature_id")).distinct()
               .groupBy("shard").agg(F.count(F.lit(1)).alias("n_features")))
    # One row per shard, so this total over all rows spans only n_shards rows.
    total = F.sum("n_examples").over(Window.partitionBy())
    return (sizes.join(touched, "shard", "left")
            .select("shard", "n_examples", F.coalesce("n_features", F.lit(0)).alias("n_features"),
                    (F.col("n_examples") / total).alias("share")))


def model_drift(commits: DataFrame, rows: DataFrame) -> DataFrame:
    """Per committed model version and kind of feature: how far parameters moved since the version before.

    ``rows`` may hold versions that were never committed, which do not count, and
    a feature twice in one version, of which the larger ``row_id`` counts. Kinds
    are 'intercept', 'item' (below the version's ``n_item_features``) and 'user'.
    ``added`` features are new in the version; ``non_finite`` ones hold a NaN or an
    infinite value. Changes (``w`` and the length of ``v``) are measured over
    features that both versions hold with finite values only.
    """
    finite = lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))
    # One row per version: a small table, of which the window needs all.
    known = commits.select("version", "n_item_features", F.lag("version").over(Window.orderBy("version")).alias("previous"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda sum, e: sum + e * e))
    latest = (rows.join(F.broadcast(known), "version").groupBy("version", "n_item_features", "previous", "feature_id")
              .agg(F.max_by(F.struct("w", "v"), "row_id").alias("p"))
              .select("version", "n_item_features", "previous", "feature_id", "p.w", "p.v")
              .withColumns({"norm": norm, "is_finite": finite(F.col("w")) & F.forall("v", finite)}))
    before = Window.partitionBy("feature_id").orderBy("version")
    old = F.lag(F.struct("version", "w", "norm", "is_finite")).over(before)
    kind = F.when(F.col("feature_id") == -1, "intercept").when(F.col("feature_id") < F.col("n_item_features"), "item").otherwise("user")
    both = latest.withColumns({"old": old, "kind": kind}).withColumn("old", F.when(F.col("old.version") == F.col("previous"), F.col("old")))
    covered = F.col("is_finite") & F.col("old.is_finite")
    moved = both.withColumns({"dw": F.when(covered, F.col("w") - F.col("old.w")), "dn": F.when(covered, F.col("norm") - F.col("old.norm"))})
    return moved.groupBy("version", "kind").agg(
        F.count(F.lit(1)).alias("features"), F.count_if(F.col("old").isNull()).alias("added"), F.count_if(~F.col("is_finite")).alias("non_finite"),
        F.sqrt(F.avg(F.col("dw") * F.col("dw"))).alias("w_rms"), F.max(F.abs("dw")).alias("w_max"),
        F.sqrt(F.avg(F.col("dn") * F.col("dn"))).alias("norm_rms"), F.max(F.abs("dn")).alias("norm_max"))
