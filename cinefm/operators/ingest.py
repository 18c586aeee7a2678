"""Rating ingest: raw submissions to accepted log rows, new accounts and rejects.

A batch of submissions (``rating_events``) is processed as a whole:

1. replayed deliveries (identical rows with one ``event_id``) count once;
2. each submission gets the first reason it is unusable, if any:
   ``missing_user`` (blank name), ``bad_rating`` (not an ASCII decimal,
   or NaN / infinite) or ``unknown_title`` (no exact catalog title);
3. accepted submissions resolve their name exactly (case and spaces count,
   lowest id on shared names) and their title exactly (lowest id);
4. unknown names become new accounts, numbered from the current feature
   count in order of their first accepted submission.

Rejects are decided before any account is created, so a rejected
submission never registers a user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefm.functions.parsing import is_blank, parse_decimal, parse_feature_ids, parse_feature_values
from cinefm.operators.common import with_sequence
from cinefm.operators.features import n_features_value


def parse_rating_events(events: DataFrame) -> DataFrame:
    """Distinct submissions with ``rating_value`` (finite double or null) and ``bad_rating``."""
    value = parse_decimal(F.col("rating"))
    return (events.dropDuplicates(["event_id"])
            .select("event_id", "ts", "user_name", "movie_title",
                    value.alias("rating_value"), value.isNull().alias("bad_rating")))


def title_lookup(movies: DataFrame) -> DataFrame:
    """One row per distinct catalog title: the lowest movie_id and its stored pos and val."""
    best = F.min_by(F.struct("movie_id", "pos", "val"), F.col("movie_id"))
    return (movies.where(F.col("title").isNotNull()).groupBy("title").agg(best.alias("m"))
            .select("title", "m.movie_id", "m.pos", "m.val"))


def name_lookup(users: DataFrame) -> DataFrame:
    """One row per distinct account name: the lowest user_id and its pos and val."""
    best = F.min_by(F.struct("user_id", "pos", "val"), F.col("user_id"))
    return (users.where(F.col("name").isNotNull()).groupBy("name").agg(best.alias("u"))
            .select("name", "u.user_id", "u.pos", "u.val"))


def resolve_users(names: DataFrame, users: DataFrame, name_col: str = "user_name") -> DataFrame:
    """Each distinct non-null name with its account (name, user_id, pos, val), nulls when unknown."""
    distinct = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    return distinct.join(name_lookup(users), "name", "left")


def resolve_items(titles: DataFrame, movies: DataFrame, title_col: str = "movie_title") -> DataFrame:
    """Each distinct non-null title with its movie (title, movie_id, pos, val), nulls when unknown."""
    distinct = titles.select(F.col(title_col).alias("title")).where(F.col("title").isNotNull()).distinct()
    return distinct.join(title_lookup(movies), "title", "left")


def reject_reason(events: DataFrame, movie_known: Column) -> Column:
    """The first reason a submission is unusable, or null."""
    return (F.when(is_blank(F.col("user_name")), F.lit("missing_user"))
            .when(parse_decimal(F.col("rating")).isNull(), F.lit("bad_rating"))
            .when(~movie_known, F.lit("unknown_title")))


@dataclass
class IngestResult:
    """The outputs of one ingest batch.

    ``checked``: every distinct submission with its reject ``reason`` (null
    when accepted), resolved movie and (for known names) account.
    ``rejects``: (event_id, user_name, movie_title, rating, reason).
    ``new_users``: (name, user_id, pos, val) registered by the batch.
    ``accepted``: one row per accepted submission with event_id, user_id,
    movie_id, rating, ts, received_at, new_user, the movie's stored pos and
    val strings, and the user's feature ``upos`` and value ``uval``.
    """

    checked: DataFrame
    rejects: DataFrame
    new_users: DataFrame
    accepted: DataFrame

    def log_rows(self) -> DataFrame:
        """Accepted submissions as rating-log rows."""
        return self.accepted.select("event_id", "user_id", "movie_id", "rating", "ts")


def check_events(events: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct submissions with reject reason, resolved movie and resolved account."""
    distinct = events.dropDuplicates(["event_id"])
    titles = title_lookup(movies).select(
        F.col("title").alias("movie_title"), "movie_id", F.col("pos").alias("mpos"), F.col("val").alias("mval"))
    with_movie = distinct.join(titles, "movie_title", "left")
    reason = reject_reason(with_movie, F.col("movie_id").isNotNull())
    names = name_lookup(users).select(F.col("name").alias("user_name"), "user_id",
                                      F.col("pos").alias("upos"), F.col("val").alias("uval"))
    return (with_movie.withColumn("reason", reason)
            .withColumn("rating_value", parse_decimal(F.col("rating")))
            .join(names, "user_name", "left"))


def register_users(checked: DataFrame, n_features: int) -> DataFrame:
    """New names among accepted submissions, numbered from ``n_features`` by first arrival.

    A name's first accepted submission is its smallest (received_at,
    event_id); slots follow that order without gaps.
    """
    fresh = checked.where(F.col("reason").isNull() & F.col("user_id").isNull())
    first = fresh.groupBy("user_name").agg(F.min(F.struct("received_at", "event_id")).alias("first"))
    numbered = with_sequence(first.select("user_name", F.col("first.received_at").alias("ra"),
                                          F.col("first.event_id").alias("eid")),
                             ["ra", "eid"], "user_id", start=n_features)
    return numbered.select(F.col("user_name").alias("name"), "user_id", F.col("user_id").alias("pos"),
                           F.lit(1.0).alias("val"))


def ingest_batch(events: DataFrame, users: DataFrame, movies: DataFrame,
                 n_features: int | None = None) -> IngestResult:
    """Run rating ingest over one batch; see the module docstring for the rules."""
    if n_features is None:
        n_features = n_features_value(movies, users)
    # Every output below derives from the checked events; checkpointing them
    # to the shared folder computes the checks once and cuts the lineage.
    from cinefm.session import checkpoint_root
    checkpoint_root(events.sparkSession)
    checked = check_events(events, users, movies).checkpoint(eager=True)
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "event_id", "user_name", "movie_title", "rating", "reason")
    new_users = register_users(checked, n_features)
    usable = checked.where(F.col("reason").isNull())
    known = usable.where(F.col("user_id").isNotNull()).withColumn("new_user", F.lit(False))
    # Only unknown names meet the new accounts, so busy known accounts are not shuffled here.
    fresh = new_users.select(F.col("name").alias("user_name"), "user_id", F.col("pos").alias("upos"), F.col("val").alias("uval"))
    unknown = (usable.where(F.col("user_id").isNull()).drop("user_id", "upos", "uval").join(fresh, "user_name")
               .withColumn("new_user", F.lit(True)))
    accepted = known.unionByName(unknown).select("event_id", "user_id", "movie_id", F.col("rating_value").alias("rating"), "ts", "received_at",
                                                 "new_user", "mpos", "mval", "upos", "uval")
    # All tables of a batch derive from these rows too.
    accepted = accepted.checkpoint(eager=True)
    return IngestResult(checked=checked, rejects=rejects, new_users=new_users, accepted=accepted)


def queue_examples(accepted: DataFrame) -> DataFrame:
    """One training example per accepted submission: movie features, then the user's.

    A movie without stored features gives null pos and val.
    """
    has = F.col("mpos").isNotNull() & F.col("mval").isNotNull()
    pos = F.when(has, F.concat(parse_feature_ids(F.col("mpos")), F.array(F.col("upos"))))
    val = F.when(has, F.concat(parse_feature_values(F.col("mval")), F.array(F.col("uval"))))
    return accepted.select(F.col("event_id").alias("example_id"), F.col("rating").alias("label"),
                           pos.alias("pos"), val.alias("val"))


def pending_users(accepted: DataFrame) -> DataFrame:
    """Distinct users of the accepted submissions: (user_id, feature_id)."""
    return accepted.select("user_id", F.col("upos").alias("feature_id")).dropDuplicates(["user_id"])


def seen_items(ratings: DataFrame) -> DataFrame:
    """(user_id, seen): the sorted distinct movies each user has rated.

    Pairs are made distinct first, so map-side aggregation collapses repeat
    ratings of hot accounts before the shuffle; a set is bounded by the catalog.
    """
    pairs = ratings.select("user_id", "movie_id").distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("seen"))


def update_seen_items(stored: DataFrame, batch_pairs: DataFrame) -> DataFrame:
    """Merge a batch's (user_id, movie_id) pairs into stored (user_id, seen) sets.

    Users absent from the batch keep their set; new users get the batch's
    movies. Merging the same batch twice gives the same sets.
    """
    batch_sets = seen_items(batch_pairs)
    merged = stored.select("user_id", F.col("seen").alias("old")).join(
        batch_sets.select("user_id", F.col("seen").alias("new")), "user_id", "full")
    empty = F.array().cast("array<bigint>")
    return merged.select("user_id", F.sort_array(F.array_union(F.coalesce("old", empty),
                                                               F.coalesce("new", empty))).alias("seen"))


def assign_daily_batch(events: DataFrame, hour: int = 12) -> DataFrame:
    """The daily cycle of each submission: the first ``hour``:00 at or after ``received_at``."""
    day = F.to_date(F.col("received_at")).cast("timestamp_ntz")
    same_day = day + F.make_dt_interval(hours=F.lit(hour))
    cycle = F.when(F.col("received_at") <= same_day, same_day).otherwise(same_day + F.make_dt_interval(days=F.lit(1)))
    return events.dropDuplicates(["event_id"]).select("event_id", "received_at", cycle.alias("cycle"))
