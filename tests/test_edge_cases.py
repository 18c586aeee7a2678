"""Edge cases of parsing, validation, eligibility, ingest and draws on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinefm.functions.hashing import draw_key
from cinefm.functions.parsing import parse_decimal
from cinefm.operators import features as feat
from cinefm.operators import ingest as ing
from cinefm.sources.tables import MOVIES, RATING_EVENTS, USERS

MOVIE_COLS = ["movie_id", "title", "genres", "director_name", "actor_1_name", "actor_2_name", "country",
              "imdb_score", "pos", "val"]


def _movies(spark, rows):
    return spark.createDataFrame(rows, MOVIES)


def test_decimal_parsing(spark):
    cases = {"4": 4.0, "4.0": 4.0, " 3.5 ": 3.5, "-1": -1.0, "1e1": 10.0, "\t2.25\n": 2.25, "+7": 7.0,
             "": None, None: None, "abc": None, "4,5": None, "½": None, "１０": None,
             "NaN": None, "inf": None, "1e999": None, "4 5": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_decimal(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_feature_lists_strings_and_arrays_agree(spark):
    strings = _movies(spark, [(1, "a", None, None, None, None, None, 6.0, " 3 7 ", "1 1.0"),
                              (2, "b", None, None, None, None, None, 6.0, "5  5", "1 1 1"),
                              (3, "c", None, None, None, None, None, 6.0, None, None)])
    arrays = spark.createDataFrame([(1, [3, 7], [1.0, 1.0]), (2, [5, 5], [1.0, 1.0, 1.0]), (3, None, None)],
                                   "movie_id bigint, pos array<bigint>, val array<double>")
    a = sorted(feat.parse_feature_lists(strings).collect())
    b = sorted(feat.parse_feature_lists(arrays).collect())
    assert a == b
    assert a[0]["pos"] == [3, 7] and a[1]["pos"] == [5, 5] and a[2]["pos"] is None


def test_example_reasons_in_order(spark):
    rows = [(1, float("nan"), [1, 1], [1.0]), (2, 3.0, [1, 2], [1.0]), (3, 3.0, [2, 2], [1.0, 1.0]),
            (4, 3.0, [-1, 2], [1.0, 1.0]), (5, 3.0, [2, 10], [1.0, 1.0]), (6, 3.0, [9, 2], [1.0, 1.0]),
            (6, 3.0, [9, 2], [1.0, 1.0])]
    df = spark.createDataFrame(rows, "example_id bigint, label double, pos array<bigint>, val array<double>")
    got = {r["example_id"]: r["reason"] for r in feat.validate_examples(df, 10).collect()}
    assert got == {1: "bad_label", 2: "length_mismatch", 3: "repeated_position", 4: "out_of_range",
                   5: "out_of_range", 6: None}


def test_signed_labels(spark):
    df = spark.createDataFrame([(i, x, [], []) for i, x in enumerate([0.0, 1.0, 2.0, 0.5, -1.0, 7.0, float("nan")])],
                               "example_id bigint, label double, pos array<bigint>, val array<double>")
    got = {r["example_id"]: r["signed_label"] for r in feat.signed_labels(df).collect()}
    assert got == {0: -1.0, 1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 1.0, 6: 1.0}


def _events(spark, rows):
    base = dt.datetime(2019, 4, 14, 12, 0, 0)
    full = [(eid, base, base + dt.timedelta(seconds=sec), name, title, rating)
            for eid, sec, name, title, rating in rows]
    return spark.createDataFrame(full, RATING_EVENTS)


def test_ingest_rules(spark):
    # Made-up accounts, titles and submissions for this test.
    users = spark.createDataFrame([(100, "Ana", 100, 1.0), (101, "Ana", 101, 1.0), (102, "bo", 102, 1.0)], USERS)
    movies = _movies(spark, [(1, "Up", None, None, None, None, None, 6.0, "0 1", "1 1"),
                             (2, "Up", None, None, None, None, None, 6.0, "2", "1"),
                             (3, "Down ", None, None, None, None, None, 6.0, "3", "1")])
    events = _events(spark, [
        (1, 1, "Ana", "Up", "4"),            # known name; shared title resolves to the lowest id
        (2, 2, "ana ", "Up", "3.5"),         # a different, new name
        (3, 3, "Zed", "Up", "abc"),          # bad rating: rejected, no account
        (4, 4, "  ", "Up", "4"),             # blank name
        (5, 5, "Zed", "Down", "4"),          # unknown title (the catalog's has a no-break space)
        (6, 6, "Zed", "Down ", "7"),    # accepted: no range check; Zed is new
        (7, 7, "ana ", "Up", "1e1"),         # second event of the same new name
        (7, 7, "ana ", "Up", "1e1"),         # replayed delivery
    ])
    result = ing.ingest_batch(events, users, movies)
    reasons = {r["event_id"]: r["reason"] for r in result.rejects.collect()}
    assert reasons == {3: "bad_rating", 4: "missing_user", 5: "unknown_title"}
    new = {r["name"]: r["user_id"] for r in result.new_users.collect()}
    assert new == {"ana ": 103, "Zed": 104}
    acc = {r["event_id"]: (r["user_id"], r["movie_id"], r["rating"], r["new_user"]) for r in result.accepted.collect()}
    assert acc == {1: (100, 1, 4.0, False), 2: (103, 1, 3.5, True), 6: (104, 3, 7.0, True), 7: (103, 1, 10.0, True)}
    pending = sorted(r["user_id"] for r in ing.pending_users(result.accepted).collect())
    assert pending == [100, 103, 104]


def test_seen_sets_merge_idempotently(spark):
    log = spark.createDataFrame([(1, 5), (1, 3), (1, 3), (2, 9)], "user_id bigint, movie_id bigint")
    stored = ing.seen_items(log)
    batch = spark.createDataFrame([(1, 4), (3, 8), (3, 8)], "user_id bigint, movie_id bigint")
    once = ing.update_seen_items(stored, batch)
    twice = ing.update_seen_items(once, batch)
    got = {r["user_id"]: r["seen"] for r in twice.collect()}
    assert got == {1: [3, 4, 5], 2: [9], 3: [8]}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_daily_cycle_assignment(spark):
    events = _events(spark, [(1, 0, "a", "t", "1"), (2, 1, "a", "t", "1"), (3, -3600, "a", "t", "1")])
    got = {r["event_id"]: r["cycle"] for r in ing.assign_daily_batch(events).collect()}
    noon = dt.datetime(2019, 4, 14, 12, 0, 0)
    assert got == {1: noon, 2: noon + dt.timedelta(days=1), 3: noon}


def test_hash_key_value(spark):
    row = spark.range(1).select(draw_key(F.lit(42), F.lit("pool"), F.lit(7), F.lit(11)).alias("h")).first()
    assert row["h"] == 145518060773194


def test_examples_sorted_when_the_user_id_falls_inside_the_movie_ids(spark):
    import datetime as dt2
    # Made-up catalog, accounts and ratings for this test.
    movies = _movies(spark, [(1, "a", None, None, None, None, None, 6.0, "9 5", "1 2"),
                             (2, "b", None, None, None, None, None, 6.0, "3 1", "1 1"),
                             (3, "c", None, None, None, None, None, 6.0, "4 4", "1 1"),
                             (4, "d", None, None, None, None, None, 6.0, "-2 2", "1 1")])
    users = spark.createDataFrame([(7, "u7", 7, 1.0), (12, "u12", 12, 0.5), (4, "u4", 4, 1.0)], USERS)
    ts = dt2.datetime(2019, 1, 1)
    ratings = spark.createDataFrame([(1, 7, 1, 4.0, ts), (2, 12, 2, 3.0, ts), (3, 4, 2, float("nan"), ts),
                                     (4, 7, 3, 2.0, ts), (5, 4, 1, 1.0, ts), (6, 12, 1, 1.0, ts),
                                     (7, 7, 4, 1.0, ts)],
                                    "event_id bigint, user_id bigint, movie_id bigint, rating double, ts timestamp_ntz")
    got = {r["example_id"]: r for r in feat.build_examples_with_rejects(ratings, movies, users).collect()}
    assert (got[1]["pos"], got[1]["val"], got[1]["reason"]) == ([5, 7, 9], [2.0, 1.0, 1.0], None)
    assert (got[2]["pos"], got[2]["val"], got[2]["reason"]) == ([1, 3, 12], [1.0, 1.0, 0.5], None)
    assert got[3]["reason"] == "bad_label"
    assert got[4]["reason"] == "repeated_position"
    assert (got[5]["pos"], got[5]["reason"]) == ([4, 5, 9], None)
    assert (got[6]["pos"], got[6]["val"], got[6]["reason"]) == ([5, 9, 12], [2.0, 1.0, 0.5], None)
    assert got[7]["reason"] == "out_of_range"
