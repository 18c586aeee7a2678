"""Declared schemas of the stored tables, and schema-checked reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("director_name", T.StringType()),
    T.StructField("actor_1_name", T.StringType()),
    T.StructField("actor_2_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("imdb_score", T.DoubleType()),
    T.StructField("pos", T.StringType()),
    T.StructField("val", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("val", T.DoubleType()),
])

RATINGS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
])

RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("movie_title", T.StringType()),
    T.StructField("rating", T.StringType()),
])

EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("pos", T.ArrayType(T.LongType())),
    T.StructField("val", T.ArrayType(T.DoubleType())),
])

MODEL = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("w", T.DoubleType()),
    T.StructField("v", T.ArrayType(T.DoubleType())),
])

REC_LISTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rec", T.ArrayType(T.LongType())),
])

WEB_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("route", T.StringType()),
    T.StructField("user_name", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

MODEL_COMMITS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("n_item_features", T.LongType()),
])

MODEL_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("version", T.LongType()),
    *MODEL.fields,
])

SCHEMAS = {
    "movies": MOVIES,
    "users": USERS,
    "ratings": RATINGS,
    "rating_events": RATING_EVENTS,
    "live_examples": EXAMPLES,
    "fm_model": MODEL,
    "rec_lists": REC_LISTS,
    "web_requests": WEB_REQUESTS,
    "embeddings": EMBEDDINGS,
    "model_commits": MODEL_COMMITS,
    "model_rows": MODEL_ROWS,
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(df: DataFrame, expected: T.StructType, what: str,
                 alternatives: dict[str, T.DataType] | None = None) -> None:
    """Fail unless every declared column exists with its declared type.

    ``alternatives`` names columns that may instead have another given type.
    Extra columns are allowed; they are dropped by the caller's projection.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{what}: missing column {field.name}")
        got = actual[field.name]
        ok = got == field.dataType or (alternatives and alternatives.get(field.name) == got)
        if not ok:
            raise SchemaMismatch(f"{what}: column {field.name} is {got.simpleString()}, "
                                 f"expected {field.dataType.simpleString()}")


#: The catalog may store its feature lists as arrays instead of strings.
FEATURE_ARRAYS = {"pos": T.ArrayType(T.LongType()), "val": T.ArrayType(T.DoubleType())}


def _declared(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """``df`` with the declared columns alone; feature lists stored as arrays are joined with single spaces."""
    check_schema(df, schema, what, FEATURE_ARRAYS if schema == MOVIES else None)
    return df.select(*[F.array_join(F.transform(f.name, lambda x: x.cast("string")), " ").alias(f.name)
                       if isinstance(f.dataType, T.StringType) and isinstance(df.schema[f.name].dataType, T.ArrayType) else f.name
                       for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table, checking it against its declared schema.

    The check uses the Parquet footer only; the scan itself stays lazy, so
    Catalyst still prunes columns and pushes filters into it.
    """
    df = _declared(spark.read.parquet(table_path(tables_dir, name)), SCHEMAS[name], name)
    return df.select(*columns) if columns else df


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: T.StructType = MOVIES, **options) -> DataFrame:
    """Load the movie catalog with its declared types.

    The catalog may store ``pos`` and ``val`` either as space-separated
    strings or as arrays; arrays are joined with single spaces, so both
    layouts give the same rows. Any other type, or a missing column, fails
    the read instead of being inferred or filled. That holds for JSON Lines
    too, which are read once, checked and kept as a table in the shared folder.
    """
    if fmt == "json":
        from cinefm.session import new_work_dir
        from cinefm.sources.documents import import_documents
        return import_documents(spark, path, schema, new_work_dir(spark, "collection"), lists=tuple(FEATURE_ARRAYS))
    return _declared(spark.read.format(fmt).options(**options).load(path), schema, path)
