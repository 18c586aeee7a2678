"""Strict reading of dumped document collections."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from cinefm.sources.documents import DocumentError, import_documents
from cinefm.sources.tables import MOVIES, read_collection

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType()),
                       T.StructField("pos", T.ArrayType(T.LongType())), T.StructField("val", T.ArrayType(T.DoubleType())),
                       T.StructField("ts", T.TimestampNTZType())])
WHOLE = {"_id": 1, "name": "x", "score": 1.5, "pos": [1, 2], "val": [1, 0.5], "ts": "2019-04-14 12:00:00.123456"}


@pytest.fixture()
def load(spark, scratch):
    runs = iter(range(100))

    def run(*lines):
        path = f"{scratch}/in{next(runs)}"
        spark.createDataFrame([(line if isinstance(line, str) else json.dumps(line),) for line in lines], "value string").write.text(path)
        return import_documents(spark, path, SCHEMA, scratch, names={"id": "_id"}).collect()

    return run


def test_values_keep_their_meaning(load):
    # Made-up documents: lists as text, numbers that JSON cannot write, white space and letters of several bytes.
    rows = load(WHOLE, {"_id": 2, "name": " a \n漢  ", "score": "NaN", "pos": " 3  7 ", "val": "1 1.0"},
                {"_id": 3, "score": 4, "pos": [], "val": [], "more": {"a": 1}}, {"_id": 3, "score": None, "name": ""})
    found = {(r.id, r.name, repr(r.score), str(r.pos), str(r.val), str(r.ts)) for r in rows}
    assert found == {(1, "x", "1.5", "[1, 2]", "[1.0, 0.5]", "2019-04-14 12:00:00.123456"), (2, " a \n漢  ", "nan", "[3, 7]", "[1.0, 1.0]", "None"),
                     (3, None, "4.0", "[]", "[]", "None"), (3, "", "None", "None", "None", "None")}


@pytest.mark.parametrize("bad", ["", "[1]", "{", "3", {"_id": "1"}, {"_id": 1.5}, {"name": 3}, {"score": "high"}, {"score": True}, {"pos": [1.5]},
                                 {"pos": ["1"]}, {"val": 3}, {"ts": "yesterday"}])
def test_bad_lines_stop_the_import(load, bad):
    with pytest.raises(DocumentError, match="1 bad lines"):
        load(WHOLE, bad)


def test_fields_without_any_value_stop_the_import(load):
    with pytest.raises(DocumentError, match="fields score, ts"):
        load({k: v for k, v in WHOLE.items() if k not in ("score", "ts")})
    assert load() == []


def test_catalog_as_json(spark, scratch):
    row = {"movie_id": 1, "title": "Up", "genres": "Drama", "director_name": "D", "actor_1_name": "A", "actor_2_name": "B", "country": "US",
           "imdb_score": 7.5, "pos": " 3 7 ", "val": "1 1"}
    spark.createDataFrame([(json.dumps(row),), (json.dumps({**row, "pos": [3, 7]}),)], "value string").write.text(f"{scratch}/good")
    assert [tuple(r) for r in read_collection(spark, f"{scratch}/good", "json").orderBy("pos").collect()] == [
        tuple(row.values()), tuple({**row, "pos": "3 7"}.values())]
    assert read_collection(spark, f"{scratch}/good", "json").schema == MOVIES
    spark.createDataFrame([(json.dumps({**row, "imdb_score": "7.5"}),)], "value string").write.text(f"{scratch}/wrong")
    with pytest.raises(DocumentError):
        read_collection(spark, f"{scratch}/wrong", "json")
