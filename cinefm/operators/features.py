"""Sparse feature construction: from catalog strings and the rating log to examples.

One feature space holds the catalog's item features (a dense block from 0)
followed by one feature per user account; a user's feature id is its ``pos``.
An example is a label plus parallel ``pos`` (feature ids) and ``val``
(feature values) arrays.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinefm.functions.parsing import parse_feature_ids, parse_feature_values
from cinefm.operators.common import with_sequence, without_copies


def _parsed(df: DataFrame, column: str, ids: bool) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.ArrayType):
        return F.col(column).cast("array<bigint>" if ids else "array<double>")
    return parse_feature_ids(F.col(column)) if ids else parse_feature_values(F.col(column))


def parse_feature_lists(movies: DataFrame) -> DataFrame:
    """Each movie's ``pos`` and ``val`` as arrays, in stored order, repeats and lengths kept.

    Accepts the catalog with feature lists stored as space-separated strings
    or as arrays; both layouts give identical rows.
    """
    return movies.select("movie_id", _parsed(movies, "pos", True).alias("pos"),
                         _parsed(movies, "val", False).alias("val"))


def valid_features(pos: Column, val: Column) -> Column:
    """Non-null, equal-length feature arrays with no repeated id."""
    return (pos.isNotNull() & val.isNotNull() & (F.size(pos) == F.size(val))
            & (F.size(F.array_distinct(pos)) == F.size(pos)))


def item_features(movies: DataFrame) -> DataFrame:
    """Parsed features of the movies whose feature lists are usable for scoring."""
    parsed = parse_feature_lists(movies)
    return parsed.where(valid_features(F.col("pos"), F.col("val")))


def feature_count(movies: DataFrame, users: DataFrame) -> DataFrame:
    """One row: the feature-space size (the next free slot), the item block size and the user count."""
    item_ids = (parse_feature_lists(movies.select("movie_id", "pos", "val"))
                .select(F.explode("pos").alias("f"), F.lit(True).alias("is_item")))
    user_ids = users.select(F.col("pos").alias("f"), F.lit(False).alias("is_item"))
    ids = item_ids.unionByName(user_ids)
    item_max = F.max(F.when(F.col("is_item"), F.col("f")))
    return ids.agg(
        (F.coalesce(F.max("f"), F.lit(-1)) + 1).cast("bigint").alias("n_features"),
        (F.coalesce(item_max, F.lit(-1)) + 1).cast("bigint").alias("n_item_features"),
        F.count(F.when(~F.col("is_item"), F.lit(1))).cast("bigint").alias("n_users"),
    )


def n_features_value(movies: DataFrame, users: DataFrame) -> int:
    """The feature-space size as a Python int (one scalar to the driver)."""
    return int(feature_count(movies, users).first()["n_features"])


def assemble_features(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct logged rating as (event_id, label, movie features + user feature).

    Ratings of movies with no features, or of users without an account, are dropped.
    No check or reordering: that is :func:`build_examples`' job.
    """
    items = parse_feature_lists(movies).where(F.col("pos").isNotNull() & F.col("val").isNotNull())
    log = without_copies(ratings.select("event_id", "user_id", "movie_id", "rating"), "event_id")
    accounts = users.select("user_id", F.col("pos").alias("upos"), F.col("val").alias("uval"))
    return (log.join(items, "movie_id").join(accounts, "user_id")
            .select("event_id", F.col("rating").alias("label"),
                    F.concat(F.col("pos"), F.array(F.col("upos"))).alias("pos"),
                    F.concat(F.col("val"), F.array(F.col("uval"))).alias("val")))


def example_reason(label: Column, pos: Column, val: Column, n_features: Column | int | None) -> Column:
    """The first reason an example cannot be trained on, or null if it can."""
    finite = label.isNotNull() & ~F.isnan(label) & (F.abs(label) != F.lit(float("inf")))
    reason = (F.when(~finite, F.lit("bad_label"))
              .when(pos.isNull() | val.isNull() | (F.size(pos) != F.size(val)), F.lit("length_mismatch"))
              .when(F.size(F.array_distinct(pos)) != F.size(pos), F.lit("repeated_position")))
    if n_features is not None:
        limit = n_features if isinstance(n_features, Column) else F.lit(n_features)
        out_of_range = F.exists(pos, lambda p: p.isNull() | (p < 0) | (p >= limit))
        reason = reason.when(out_of_range, F.lit("out_of_range"))
    return reason


def sort_features(pos: Column, val: Column) -> tuple[Column, Column]:
    """The (position, value) pairs sorted by ascending position, as two arrays."""
    pairs = F.array_sort(F.arrays_zip(pos.alias("p"), val.alias("x")))
    return F.transform(pairs, lambda e: e["p"]), F.transform(pairs, lambda e: e["x"])


def build_examples_with_rejects(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Assembled examples with a ``reason`` column: null when usable.

    Usable rows have a finite label, equal lengths, no repeated position and
    every position in [0, n_features). Their pairs are sorted by position.
    Everything about the movie's part (lengths, repeats, range, the sorted
    pairs) is decided once per movie; per rating only the label and the
    user's feature are checked, and the user's feature is appended when it
    lies above the movie's ids (the usual case: user ids follow the item
    block), with a full sort only otherwise.
    """
    n = F.lit(n_features_value(movies, users))
    parsed = parse_feature_lists(movies).where(F.col("pos").isNotNull() & F.col("val").isNotNull())
    spos, sval = sort_features(F.col("pos"), F.col("val"))
    items = parsed.select(
        "movie_id", "pos", "val", spos.alias("spos"), sval.alias("sval"),
        F.array_max("pos").alias("mmax"),
        (F.size("pos") != F.size("val")).alias("m_len"),
        (F.size(F.array_distinct("pos")) != F.size("pos")).alias("m_rep"),
        F.exists("pos", lambda p: p.isNull() | (p < 0) | (p >= n)).alias("m_out"))
    log = without_copies(ratings.select("event_id", "user_id", "movie_id", "rating"), "event_id")
    accounts = users.select("user_id", F.col("pos").alias("upos"), F.col("val").alias("uval"))
    joined = log.join(items, "movie_id").join(accounts, "user_id")
    label, upos = F.col("rating"), F.col("upos")
    finite = label.isNotNull() & ~F.isnan(label) & (F.abs(label) != F.lit(float("inf")))
    reason = (F.when(~finite, F.lit("bad_label"))
              .when(F.col("m_len"), F.lit("length_mismatch"))
              .when(F.col("m_rep") | F.array_contains("pos", upos), F.lit("repeated_position"))
              .when(F.col("m_out") | upos.isNull() | (upos < 0) | (upos >= n), F.lit("out_of_range")))
    raw_pos = F.concat(F.col("pos"), F.array(upos))
    raw_val = F.concat(F.col("val"), F.array(F.col("uval")))
    appended = F.col("mmax").isNull() | (upos > F.col("mmax"))
    full_pos, full_val = sort_features(raw_pos, raw_val)
    kept_pos = F.when(appended, F.concat(F.col("spos"), F.array(upos))).otherwise(full_pos)
    kept_val = F.when(appended, F.concat(F.col("sval"), F.array(F.col("uval")))).otherwise(full_val)
    return joined.select(
        F.col("event_id").alias("example_id"), label.alias("label"),
        F.when(reason.isNull(), kept_pos).otherwise(raw_pos).alias("pos"),
        F.when(reason.isNull(), kept_val).otherwise(raw_val).alias("val"),
        reason.alias("reason"))


def build_examples(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Validated training examples, one per usable logged rating."""
    return (build_examples_with_rejects(ratings, movies, users)
            .where(F.col("reason").isNull()).drop("reason"))


def validate_examples(examples: DataFrame, n_features: Column | int | None) -> DataFrame:
    """One row per distinct example_id with the first reason it is unusable (null if usable)."""
    distinct = examples.dropDuplicates(["example_id"])
    return distinct.select("example_id",
                           example_reason(F.col("label"), F.col("pos"), F.col("val"), n_features).alias("reason"))


def usable_examples(examples: DataFrame, n_features: int) -> DataFrame:
    """The distinct examples that :func:`validate_examples` accepts."""
    distinct = examples.dropDuplicates(["example_id"])
    return distinct.where(example_reason(F.col("label"), F.col("pos"), F.col("val"), n_features).isNull())


def vector_examples(rows: DataFrame, size: int, vector: str = "x", label: str = "label", key: str = "example_id") -> DataFrame:
    """Training examples of dense vectors: example_id, label, null ``pos``, ``val`` and the first ``reason`` against them.

    The vectors are arrays of numbers or of Spark's vector type. Usable ones have
    ``size`` finite entries and a finite label; their reason is null.
    """
    is_array = isinstance(rows.schema[vector].dataType, T.ArrayType)
    val = F.col(vector).cast("array<double>") if is_array else vector_to_array(vector)
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    reason = (F.when(val.isNull(), "no_vector").when(F.size(val) != size, "wrong_length").when(~F.forall(val, finite), "bad_entry")
              .when(~finite(F.col(label)), "bad_label"))
    return rows.select(F.col(key).alias("example_id"), F.col(label).cast("double").alias("label"), F.lit(None).cast("array<bigint>").alias("pos"),
                       val.alias("val"), reason.alias("reason"))


def signed_labels(examples: DataFrame) -> DataFrame:
    """Label 0 becomes -1.0 and every other label (NaN included) +1.0."""
    return (examples.dropDuplicates(["example_id"])
            .select("example_id", "label",
                    F.when(F.col("label") == 0, F.lit(-1.0)).otherwise(F.lit(1.0)).alias("signed_label")))


def item_tokens(movies: DataFrame) -> DataFrame:
    """(movie_id, field, token) for every attribute value of every movie; nulls give no token."""
    genre = F.explode(F.split(F.col("genres"), r"\|")).alias("token")
    single = [("item", F.col("movie_id").cast("string")), ("director", F.col("director_name")),
              ("actor_1", F.col("actor_1_name")), ("actor_2", F.col("actor_2_name")),
              ("country", F.col("country"))]
    structs = F.array(*[F.struct(F.lit(f).alias("field"), c.alias("token")) for f, c in single])
    singles = movies.select("movie_id", F.inline(structs))
    genres = (movies.where(F.col("genres").isNotNull()).select("movie_id", F.lit("genre").alias("field"), genre)
              .where(F.col("token") != ""))
    return singles.unionByName(genres).where(F.col("token").isNotNull())


def encode_item_features(movies: DataFrame) -> DataFrame:
    """One-hot item features: vocabulary numbered by (field, token) in byte order.

    Output: one row per movie and distinct token with field, token,
    feature_id and x = 1.0. Numbering is gap-free and computed without a
    single-task window.
    """
    tokens = item_tokens(movies).dropDuplicates(["movie_id", "field", "token"])
    vocabulary = with_sequence(tokens.select("field", "token").distinct(), ["field", "token"], "feature_id")
    return (tokens.join(vocabulary, ["field", "token"])
            .select("movie_id", "field", "token", "feature_id", F.lit(1.0).alias("x")))


def missing_model_features(movies: DataFrame, users: DataFrame, examples: DataFrame, model: DataFrame) -> DataFrame:
    """Feature ids in use by the catalog, accounts or queue that have no model row."""
    in_movies = (parse_feature_lists(movies.select("movie_id", "pos", "val")).select(F.explode("pos").alias("feature_id"))
                 .distinct().withColumn("src", F.lit(1)))
    in_users = users.select(F.col("pos").alias("feature_id")).distinct().withColumn("src", F.lit(2))
    in_queue = examples.select(F.explode("pos").alias("feature_id")).distinct().withColumn("src", F.lit(4))
    used = (in_movies.unionByName(in_users).unionByName(in_queue)
            .where(F.col("feature_id").isNotNull() & (F.col("feature_id") != -1))
            .groupBy("feature_id").agg(F.bit_or("src").alias("src")))
    missing = used.join(model.select("feature_id"), "feature_id", "left_anti")
    return missing.select("feature_id",
                          (F.col("src").bitwiseAND(1) > 0).alias("in_movies"),
                          (F.col("src").bitwiseAND(2) > 0).alias("in_users"),
                          (F.col("src").bitwiseAND(4) > 0).alias("in_queue"))
