"""The source mix: targets against shares handed out in turns, and the rules that every mix must keep."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinefm.llm import jobs, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes, weights, share, epochs):
    """Hand out the total by weight, and what a source cannot take again by weight, until all fits."""
    left, free, targets = share * sum(sizes.values()), {s for s in sizes if weights.get(s)}, dict.fromkeys(sizes, 0.0)
    while free:
        total = sum(weights[s] for s in free)
        full = [s for s in free if left * weights[s] / total > epochs * sizes[s]]
        if not full:
            return targets | {s: left * weights[s] / total for s in free}
        for s in full:
            targets[s] = float(epochs * sizes[s])
        left -= sum(targets[s] for s in full)
        free -= set(full)
    return targets


@pytest.mark.parametrize("share", [0.0, 0.4, 1.0, 1.5, 2.0, 3.0])
def test_targets(spark, share):
    sizes = {"a": 1000, "b": 10, "c": 300, None: 77, "d": 0, "e": 500, "f": 1}
    weights = {"a": 1.0, "b": 5.0, "c": 2.0, None: 1.0, "d": 3.0, "f": 0.0, "unused": 4.0}
    got = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"),
                                    spark.createDataFrame(list(weights.items()), "source string, weight double"), share, 2).collect()
    expected = plain_targets(sizes, weights, share, 2)
    assert {r.source: pytest.approx(r.target) for r in got} == expected
    assert [r.source for r in sorted(got, key=lambda r: r.number)] == ["a", "b", "c", "d", "e", "f", None]


@pytest.fixture(params=["small", "odd", "empty"])
def docs(request, spark, sf001):
    if request.param == "small":
        return spark.read.parquet(f"{sf001}/documents.parquet")
    # Made up: null and empty texts, a null source, repeated rows, one very long text, and columns named like the operator's own.
    rows = [(i, " ".join(["word"] * (i % 13)), "abc"[i % 3], "x") for i in range(200)]
    rows += [(1, None, "a", None), (2, "", "b", "x"), (None, "no key", None, "x"), (7, "same", "c", "x"), (7, "same", "c", "x"), (9, "long " * 50_000, "b", "x")]
    return spark.createDataFrame(rows if request.param == "odd" else [], "doc_id bigint, text string, source string, size string")


def test_mix_keeps_its_rules(spark, docs):
    weights = spark.createDataFrame([(s, 1.0 + i % 3) for i, s in enumerate(["a", "b", "c", None, *(f"src{n}" for n in range(20))])], "source string, weight double")
    mix = source_mix.mix_sources(docs, weights, share=1.3, epochs=2, seed=4)
    rows = mix.collect()
    texts = docs.select("doc_id", "source", "text").collect()
    assert sorted(((r.doc_id, r.source, r["size"]) for r in rows), key=repr) == sorted(
        ((t.doc_id, t.source, len(WORD.findall(t.text or ""))) for t in texts), key=repr)
    per_source = defaultdict(list)
    for r in rows:
        per_source[r.source].append(r)
    for found in per_source.values():
        assert sum(r.taken for r in found) == pytest.approx(found[0].target, abs=0.5)
        # Whole epochs first: all documents are taken equally often, but for those of the sample and the one that ends it.
        epochs = int(found[0].target // found[0].source_size) if found[0].source_size else 0
        assert all(epochs * r["size"] <= r.taken <= (epochs + 1) * r["size"] for r in found)
        assert sum(r.taken not in (epochs * r["size"], (epochs + 1) * r["size"]) for r in found) <= 1
    again = source_mix.mix_sources(docs.repartition(3), weights, share=1.3, epochs=2, seed=4)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_good_texts_come_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("ten words of text").alias("text"),
                                    F.when(F.col("id") % 2 == 0, 0.9).otherwise(0.1).alias("q"))
    mix = source_mix.mix_sources(docs, spark.createDataFrame([("a", 1.0)], "source string, weight double"), share=0.1, quality=F.col("q"))
    taken = mix.where("taken > 0")
    # With a tenth of the rows drawn, weights of 9 to 1 hold nearly as chances: 360 good rows against 40.
    assert taken.count() == 400 and 330 <= taken.where("doc_id % 2 = 0").count() <= 385


def test_text_quality(spark):
    texts = [("A plain line of prose.",), ("A plain line of prose.\nHome | News | Sports | Weather | More",), ("BUY NOW CHEAP PILLS",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(texts, "text string").select(source_mix.text_quality(F.col("text"))).collect()]
    assert got[0] == 1 and 0.1 < got[1] < 1 and got[2:] == pytest.approx([0.1] * 3)


def test_whole_table(spark, sf001):
    rows = jobs.document_mix(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    sizes = defaultdict(int)
    for d in docs:
        sizes[d.source] += len(WORD.findall(d.text or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
    targets = plain_targets(sizes, weights, 1.5, 2)
    source = {d.doc_id: d.source for d in docs}
    assert len(rows) == len(docs)
    assert all(r.target == pytest.approx(targets[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]] for r in rows)
