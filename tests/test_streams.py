"""Streams over several files: batch boundaries, restarts, replays and failed micro-batches."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cinefm.operators import ingest as ing
from cinefm.sources.tables import MOVIES, USERS
from cinefm.streaming.ingest import ingest_stream, registered_users
from cinefm.streaming.queue import consume_queue

T0 = dt.datetime(2019, 4, 14, 12, 0, 0)


def _write_files(folder: str, batches: list[pa.Table]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, table in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        # File streams take files in modification order; make that the batch order.
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _events(rows):
    return pa.table({
        "event_id": pa.array([r[0] for r in rows], pa.int64()),
        "ts": pa.array([T0 + dt.timedelta(seconds=r[1]) for r in rows], pa.timestamp("us")),
        "received_at": pa.array([T0 + dt.timedelta(seconds=r[1] + 1) for r in rows], pa.timestamp("us")),
        "user_name": pa.array([r[2] for r in rows], pa.string()),
        "movie_title": pa.array([r[3] for r in rows], pa.string()),
        "rating": pa.array([r[4] for r in rows], pa.string()),
    })


@pytest.fixture()
def catalog(spark):
    # Made-up accounts and movies for these tests.
    users = spark.createDataFrame([(10, "Ana", 10, 1.0), (11, "Bo", 11, 1.0)], USERS)
    movies = spark.createDataFrame([(1, "Up", None, None, None, None, None, 6.0, "0 1", "1 1"),
                                    (2, "Down", None, None, None, None, None, 9.0, "2", "1")], MOVIES)
    return users, movies


BATCHES = [
    [(1, 1, "Ana", "Up", "4"), (2, 2, "Cy", "Up", "3"), (3, 3, "Bo", "Nope", "3")],
    [(4, 4, "Cy", "Down", "5"), (2, 2, "Cy", "Up", "3"), (5, 5, "Di", "Down", "abc")],
    [(6, 6, "Di", "Up", "2.5"), (7, 7, "Ed", "Down", "1")],
]


def test_ingest_stream_matches_batch_except_registration(spark, scratch, catalog):
    users, movies = catalog
    src = os.path.join(scratch, "events")
    _write_files(src, [_events(b) for b in BATCHES])
    root = os.path.join(scratch, "state")
    rows = {r["event_id"]: r for r in ingest_stream(spark, src, users, movies, root).collect()}
    assert sorted(rows) == [1, 2, 4, 6, 7]
    # Slots continue from the feature count after each micro-batch: Cy in batch 0, Di and Ed in batch 2.
    new = {r["name"]: r["user_id"] for r in registered_users(spark, root).collect()}
    assert new == {"Cy": 12, "Di": 13, "Ed": 14}
    assert rows[2]["user_id"] == 12 and rows[2]["new_user"] is True
    assert rows[4]["user_id"] == 12 and rows[4]["new_user"] is False
    everything = spark.createDataFrame([r for b in BATCHES for r in _events(b).to_pylist()],
                                       "event_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
                                       "user_name string, movie_title string, rating string")
    batch = {r["event_id"]: r for r in ing.ingest_batch(everything, users, movies).accepted.collect()}
    assert sorted(batch) == sorted(rows)
    for eid in rows:
        for col in ("movie_id", "rating", "ts"):
            assert rows[eid][col] == batch[eid][col]
    again = ingest_stream(spark, src, users, movies, root)
    assert again.count() == len(rows)


def test_queue_hands_each_example_once_across_failure_and_restart(spark, scratch):
    def table(rows):
        return pa.table({"example_id": pa.array([r[0] for r in rows], pa.int64()),
                         "label": pa.array([r[1] for r in rows], pa.float64()),
                         "pos": pa.array([r[2] for r in rows], pa.list_(pa.int64())),
                         "val": pa.array([r[3] for r in rows], pa.list_(pa.float64()))})
    files = [[(1, 4.0, [0], [1.0]), (1, 4.0, [0], [1.0]), (2, 3.0, [1], [1.0])],
             [(3, 2.0, [0, 1], [1.0, 1.0]), (2, 3.0, [1], [1.0])],
             [(4, float("nan"), [5, 5], [1.0])]]
    src = os.path.join(scratch, "queue")
    _write_files(src, [table(f) for f in files])
    root = os.path.join(scratch, "queue_state")
    handed: list[int] = []
    calls = {"n": 0}

    def flaky(examples, batch_id):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("trainer failed")  # made-up failure for this test
        handed.extend(r["example_id"] for r in examples.collect())

    with pytest.raises(Exception):
        consume_queue(spark, src, root, flaky)
    result = consume_queue(spark, src, root, flaky)
    assert sorted(handed) == [1, 2, 3, 4]
    assert sorted(r["example_id"] for r in result.collect()) == [1, 2, 3, 4]
    assert consume_queue(spark, src, root, flaky).count() == 4
    assert sorted(handed) == [1, 2, 3, 4]


def test_daily_cycle_commits_once_per_batch(spark, scratch, sf001):
    from cinefm.plans.context import table
    from cinefm.sources.commits import read_commits
    from cinefm.sources.tables import RATING_EVENTS
    from cinefm.streaming.cycle import update_cycle_stream

    events = pq.read_table(os.path.join(sf001, "rating_events.parquet"))
    ids = events.column("event_id").to_pylist()
    cut = sorted(ids)[len(ids) // 2]
    first = events.filter(pc.less(events.column("event_id"), cut))
    second = events.filter(pc.greater_equal(events.column("event_id"), cut))
    src = os.path.join(scratch, "days")
    _write_files(src, [first, second])
    names = ["movies", "users", "ratings", "live_examples", "fm_model", "rec_lists"]
    tables = {n: table(spark, sf001, n) for n in names}
    tables["rating_events_schema"] = RATING_EVENTS
    root = os.path.join(scratch, "cycle")
    lists = update_cycle_stream(spark, src, tables, root)
    cycles = read_commits(spark, root, "cycle")
    models = [m for c in cycles for m in read_commits(spark, f"{c['path']}/model", "model")]
    assert [c["version"] for c in cycles] == [0, 1]
    assert len(models) == 2 and {m["k"] for m in models} == {5}
    assert all(len(r["rec"]) == len(set(r["rec"])) for r in lists.collect())
    again = update_cycle_stream(spark, src, tables, root)
    assert len(read_commits(spark, root, "cycle")) == 2
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, lists.collect()))
