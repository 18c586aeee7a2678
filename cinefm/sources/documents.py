"""Strict import of document collections dumped as JSON Lines.

Spark's own JSON reader turns a value of the wrong type into null and fills
missing fields, so a broken dump passes unnoticed. Here every value keeps the
type it has in the document until it is checked against the declared one, and
a dump with a single bad line is refused with the places where it is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinefm.functions.parsing import parse_feature_ids, parse_feature_values
from cinefm.session import attempt_path

_NUMBER = r"BIGINT|DECIMAL\(\d+, ?\d+\)|DOUBLE|FLOAT"
#: Strings that stand for doubles which JSON cannot write.
_NOT_NUMBERS = ("NaN", "Infinity", "-Infinity")


class DocumentError(ValueError):
    """A dump holds a line that is no object, a value of the wrong type, or no value at all of a declared field."""


def _typed(document: Column, name: str, dtype: T.DataType, or_list: bool = False) -> tuple[Column, Column]:
    """A field as its declared type, and whether the document has it with another type.

    A feature list (``array<bigint>`` or ``array<double>``) may also be one
    string of numbers between spaces. With ``or_list``, a string may also be a
    list of numbers, which are then joined with single spaces.
    """
    path = f"$.{name}"
    found = F.coalesce(F.schema_of_variant(F.try_variant_get(document, path, "variant")), F.lit("VOID"))
    value = F.try_variant_get(document, path, dtype.simpleString())
    text = F.try_variant_get(document, path, "string")
    if isinstance(dtype, T.StringType):
        is_list = found.rlike(f"^ARRAY<({_NUMBER}|VOID)>$") if or_list else F.lit(False)
        good = (found == "STRING") | is_list
        value = F.when(is_list, F.array_join(F.try_variant_get(document, path, "array<string>"), " ")).otherwise(value)
    elif isinstance(dtype, T.LongType):
        good = found == "BIGINT"
    elif isinstance(dtype, T.DoubleType):
        good = found.rlike(f"^({_NUMBER})$") | ((found == "STRING") & text.isin(*_NOT_NUMBERS))
        value = F.when(found == "STRING", text.try_cast("double")).otherwise(value)
    elif isinstance(dtype, T.TimestampNTZType):
        value = text.try_cast("timestamp_ntz")
        good = (found == "STRING") & value.isNotNull()
    elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.LongType, T.DoubleType)):
        whole = isinstance(dtype.elementType, T.LongType)
        good = found.rlike(f"^ARRAY<({'BIGINT' if whole else _NUMBER}|VOID)>$") | (found == "STRING")
        parsed = parse_feature_ids(text) if whole else parse_feature_values(text)
        value = F.when(found == "STRING", parsed).otherwise(value)
    else:
        raise TypeError(f"{name}: documents cannot hold {dtype.simpleString()}")
    return value, ~good & (found != "VOID")


def write_documents(spark: SparkSession, path: str, schema: T.StructType, target: str, names: dict[str, str] | None = None,
                    lists: tuple[str, ...] = ()) -> str:
    """Read a collection, write it as a table below ``target`` and return the table's folder.

    ``path`` holds one JSON object per line. ``names`` gives the document's name
    for columns that have another one there. Columns in ``lists`` are strings that
    some documents store as lists of numbers. A field that is left out or null
    gives null; text is kept as it is. Fields that are not declared are ignored.
    Raises :class:`DocumentError` if a line is no object, a value has the wrong
    type, or a declared field is in none of the objects. Nothing counts as
    imported then: the rows written so far are in a folder that is not returned. An empty collection
    gives an empty table. Read the folder with ``schema``; bad lines are marked in columns beside it.
    """
    names = names or {}
    document = F.try_parse_json("value")
    lines = spark.read.option("lineSep", "\n").text(path).select("value", document.alias("document"), F.input_file_name().alias("file"))
    fields = {f.name: _typed(F.col("document"), names.get(f.name, f.name), f.dataType, f.name in lists) for f in schema.fields}
    is_object = F.coalesce(F.schema_of_variant("document").startswith("OBJECT"), F.lit(False))
    wrong = F.concat_ws(", ", *[F.when(bad, F.lit(names.get(name, name))) for name, (_, bad) in fields.items()])
    problem = F.when(~is_object, F.lit("no JSON object")).when(wrong != "", F.concat(F.lit("wrong type: "), wrong))
    typed = lines.select(*[value.alias(name) for name, (value, _) in fields.items()], problem.alias("_problem"),
                         F.when(problem.isNotNull(), F.struct("file", F.substring("value", 1, 200).alias("line"))).alias("_where"))
    seen, folder = Observation(), attempt_path(target, "documents")
    typed.observe(seen, F.count(F.lit(1)).alias("_lines"), F.count("_problem").alias("_bad"),
                  *[F.count(f.name).alias(f.name) for f in schema.fields]).write.parquet(folder)
    written, counts = spark.read.parquet(folder), seen.get
    if counts["_bad"]:
        examples = written.where(F.col("_problem").isNotNull()).limit(5).collect()
        raise DocumentError(f"{path}: {counts['_bad']} bad lines, such as " + "; ".join(f"{r._problem} in {r._where.file}: {r._where.line}" for r in examples))
    missing = [names.get(f.name, f.name) for f in schema.fields if counts["_lines"] and not counts[f.name]]
    if missing:
        raise DocumentError(f"{path}: no object has the fields {', '.join(missing)}")
    return folder


def import_documents(spark: SparkSession, path: str, schema: T.StructType, target: str, **options) -> DataFrame:
    """The table that :func:`write_documents` writes."""
    return spark.read.schema(schema).parquet(write_documents(spark, path, schema, target, **options))
