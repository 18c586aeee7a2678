"""Physical plans: pushed filters, pruned scans, broadcast joins and no Python in scoring."""

from __future__ import annotations

from cinefm.plans import catalog, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_eligibility_filter_reaches_the_scan(spark, sf001):
    plan = _plan(catalog.eligible_items(spark, sf001))
    assert "PushedFilters: [IsNotNull(imdb_score), GreaterThan(imdb_score,5.0)]" in plan


def test_card_scan_reads_only_card_columns(spark, sf001):
    plan = _plan(catalog.item_cards(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "pos" not in schema and "val" not in schema


def test_log_scoring_stays_in_the_jvm_with_broadcast_lookups(spark, sf001):
    plan = _plan(scoring.score_rating_log(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan


def test_queue_scoring_has_one_aggregate_and_no_python(spark, sf001):
    plan = _plan(scoring.score_sparse(spark, sf001))
    assert "HashAggregate" in plan
    assert "Python" not in plan


def test_log_scoring_without_broadcasts_gives_the_same_rows(spark, sf001):
    from pyspark.sql import functions as F

    from cinefm.operators import features, scoring as sc
    from cinefm.plans.context import table
    log = (table(spark, sf001, "ratings").dropDuplicates(["event_id"])
           .select(F.col("event_id").alias("example_id"), F.col("rating").alias("label"), "movie_id", "user_id"))
    items = features.parse_feature_lists(table(spark, sf001, "movies"))
    users, model = table(spark, sf001, "users"), table(spark, sf001, "fm_model")
    n = features.n_features_value(table(spark, sf001, "movies"), users)
    small = sc.score_rating_log(log, items, users, model, n)
    a = sorted((r[0], round(r[2], 9)) for r in small.collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = sc.score_rating_log(log, items, users, model, n)
        assert "SortMergeJoin" in _plan(large) or "ShuffledHashJoin" in _plan(large)
        b = sorted((r[0], round(r[2], 9)) for r in large.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert a == b and len(a) > 0
