"""The lasting store, and the jobs that keep their state in it."""

from __future__ import annotations

import shutil
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from cinefm.plans import accounts, backlog
from cinefm.plans.context import ingest, table
from cinefm.sources.state_store import MERGE, StateStore
from cinefm.sources.tables import USERS
from oracle import assert_same_rows, duck


def test_commits_are_whole_and_happen_once(spark, scratch):
    store = StateStore(spark, scratch, {"users": USERS, "other": USERS})
    assert store.read("users").count() == 0 and store.rows("users") == 0
    one = spark.createDataFrame([(1, "a", 1, 1.0)], USERS)
    assert store.commit("b1", add={"users": one, "other": one}, facts={"x": 1})
    assert not store.commit("b1", add={"users": one})
    # A commit that fails half-way changes no table.
    broken = one.withColumn("name", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception, match="stop"):
        store.commit("b2", add={"users": one, "other": broken})
    assert store.rows("users") == store.read("users").count() == 1
    assert store.commit("b3", replace={"users": one.union(one)}, facts={"y": 2})
    assert store.rows("users") == 2 and store.rows("other") == 1 and store.head().facts == {"x": 1, "y": 2}


def test_parts_are_merged_but_never_the_first(spark, scratch):
    store = StateStore(spark, scratch, {"users": USERS})
    first = None
    for i in range(2 * MERGE + 3):
        store.commit(f"b{i}", add={"users": spark.createDataFrame([(i, str(i), i, 1.0)], USERS)})
        first = first or store.head().parts["users"][0]["path"]
    parts = store.head().parts["users"]
    assert parts[0]["path"] == first and len(parts) < MERGE and sum(p["rows"] for p in parts) == 2 * MERGE + 3
    assert sorted(r.user_id for r in store.read("users").collect()) == list(range(2 * MERGE + 3))


@pytest.fixture()
def few_hours(odd, scratch) -> str:
    """The odd tables with the submissions of four hours alone, so that the test has few batches."""
    for name in ("users", "movies", "ratings"):
        shutil.copy(f"{odd}/{name}.parquet", f"{scratch}/{name}.parquet")
    duckdb.sql(f"COPY (SELECT * FROM '{odd}/rating_events.parquet' WHERE hour(received_at) IN (13, 14, 23, 2)) TO '{scratch}/rating_events.parquet'")
    return scratch


def test_backlog_equals_one_ingest_and_replays_change_nothing(spark, few_hours):
    tables, root = few_hours, f"{few_hours}/store"
    result = backlog.ingest_backlog(spark, tables, root)
    assert_same_rows(result, duck(tables), backlog.INGEST_BACKLOG_SQL)
    report = result.orderBy("batch").collect()
    assert len(report) == 4
    whole = ingest(spark, tables)
    store = backlog.open_store(spark, root, tables)
    stored = table(spark, tables, "users")
    assert Counter(map(tuple, store.read("users").select("user_id", "name").collect())) == Counter(
        map(tuple, stored.select("user_id", "name").unionByName(whole.new_users.select("user_id", "name")).collect()))
    expected = whole.log_rows().unionByName(table(spark, tables, "ratings"))
    assert Counter(map(repr, store.read("ratings").collect())) == Counter(map(repr, expected.select(store.read("ratings").columns).collect()))
    assert store.read("rejects").count() == whole.rejects.count()
    assert store.read("seen").distinct().count() == store.rows("seen") == report[-1].seen_total
    assert store.read("examples").count() == store.read("ratings").count() - table(spark, tables, "ratings").count()
    version = store.head().version
    again = backlog.ingest_backlog(spark, tables, root).orderBy("batch").collect()
    assert again == report and store.head().version == version
    # The same submissions under another batch id are known already.
    assert backlog.ingest_into(store, table(spark, tables, "rating_events"), table(spark, tables, "movies"), "2100-01-01 00:00:00")
    late = backlog.batch_report(store).orderBy(F.desc("batch")).first()
    assert (late.submissions, late.new_users, late.log_total) == (0, 0, report[-1].log_total)


def test_purge_leaves_all_other_rows(spark, odd, scratch):
    store, users = accounts.open_traces(spark, scratch, odd), table(spark, odd, "users")
    before = {name: Counter(map(repr, store.read(name).collect())) for name in accounts.TRACES}
    report = accounts.purge(store, users, "purge").collect()
    assert report
    gone = {r.user_id for r in report}
    removed = dict.fromkeys(accounts.TRACES, 0)
    for name in accounts.TRACES:
        after = Counter(map(repr, store.read(name).collect()))
        assert not after - before[name]
        removed[name] = sum((before[name] - after).values())
    assert removed == {"ratings": sum(r.log_rows for r in report), "live_examples": sum(r.queue_rows for r in report),
                       "rec_lists": sum(r.had_list for r in report), "fm_model": sum(r.had_model_row for r in report)}
    assert not [r for r in store.read("live_examples").collect() if gone & set(r.pos or [])]
    assert accounts.purge(store, users, "again").count() == 0 and store.head().version == 2
