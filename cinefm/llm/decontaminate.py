"""Benchmark passages inside documents, by a prefix-filtered join on rare shingles.

A benchmark item is a set of windows of consecutive words. A document contains a
window only if it has all of the window's shingles, so it must have the rarest
one: the necessary prefix of an exact containment is one shingle. Documents are
joined to windows on that shingle alone. Where it stands in the window and how
long the window is bound where the window can lie in the document, and the words
there are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefm.llm.hash_tables import count_hashes, filter_of, may_hold, slot_of
from cinefm.llm.stored import stored
from cinefm.llm.words import ALPHANUMERIC, window_hashes, word_hashes
from cinefm.session import ship_package

SHINGLE = 3


def _shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, bounds, words in word_hashes(texts, ALPHANUMERIC):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b > a:
                yield window_hashes(words[a:b], min(SHINGLE, b - a))


def _uses(texts: pa.Array) -> Iterator[np.ndarray]:
    """Shingles of a whole block at once; those across two texts do not matter for a rank."""
    for _, _, words in word_hashes(texts, ALPHANUMERIC):
        yield window_hashes(words, SHINGLE)


def item_windows(items: DataFrame, uses: np.ndarray, window: int) -> DataFrame:
    """(anchor, at, words, item_id): each window's rarest shingle, its place in the window, and the window's words."""
    counts = items.sparkSession.sparkContext.broadcast(uses)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, places, rows, values = [], [], [], []
            for row, bounds, words in word_hashes(batch.column(1), ALPHANUMERIC):
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    own = words[a:b]
                    size = min(window, len(own))
                    for start in range(len(own) - size + 1 if size else 0):
                        inside = own[start:start + size]
                        shingles = window_hashes(inside, min(SHINGLE, size))
                        at = np.lexsort((shingles, counts.value[slot_of(shingles)]))[0]
                        anchors.append(shingles[at])
                        places.append(at)
                        rows.append(row + i)
                        values.append(inside.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(anchors, np.uint64).view(np.int64)), pa.array(places, pa.int32()), pa.array(values, pa.list_(pa.int64())),
                 batch.column(0).take(pa.array(rows, pa.int64()))], ["anchor", "at", "words", "item_id"])

    return items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "anchor bigint, at int, words array<bigint>, item_id string").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_words, n_hit, n_items, items, contaminated) for every row of ``docs``.

    ``items`` has item_id and text. A window is ``window`` consecutive words of
    an item, or all words of a shorter one. ``n_hit`` counts the document's
    words inside any occurrence of a window, ``items`` has the sorted ids (as
    strings) of the items that occur. Letters A-Z match a-z. A null text has no
    words, an item without words or id has no windows, and repeated rows of
    either table change nothing for the others.
    """
    ship_package(docs.sparkSession)
    windows = stored(item_windows(items, count_hashes(docs.select(text), _uses), window), "item-windows")
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(windows, "anchor"))
    reach = window - 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, words in word_hashes(batch.column(1), ALPHANUMERIC):
                found = []
                sizes = np.diff(bounds)
                for size in range(1, SHINGLE + 1):  # whole items shorter than a shingle are found by all their words
                    shingles = window_hashes(words, size)
                    at = np.flatnonzero(may_hold(wanted.value, shingles))
                    doc = np.searchsorted(bounds, at, "right") - 1
                    inside = at + size <= bounds[doc + 1]
                    found.append((at[inside], doc[inside], shingles[at[inside]]))
                at, doc, anchor = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(doc, kind="stable")
                at, doc, anchor = at[order], doc[order], anchor[order]
                first, last = np.maximum(at - reach, bounds[doc]), np.minimum(at + window, bounds[doc + 1])
                length = last - first
                ends = np.concatenate([[0], np.cumsum(length)])
                near = words[np.arange(ends[-1]) + np.repeat(first - ends[:-1], length)]
                places = pa.StructArray.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array((first - bounds[doc]).astype(np.int32)), pa.array((at - first).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(near.view(np.int64)))], ["anchor", "first", "before", "near"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)), pa.array(sizes), pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(doc, np.arange(len(sizes) + 1)).astype(np.int32)), places)], ["_row", "n_words", "_places"])

    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key")).alias("_row"), text)
    scanned = rows.mapInArrow(scan, f"_row {rows.schema['_row'].dataType.simpleString()}, n_words bigint, "
                              "_places array<struct<anchor: int8, first: int, before: int, near: array<bigint>>>".replace("int8", "bigint"))
    places = scanned.select("_row", "n_words", F.explode_outer("_places").alias("p")).select("_row", "n_words", "p.*")
    begin, length = F.col("before") - F.col("at"), F.size("words")
    fits = (begin >= 0) & (begin + length <= F.size("near")) & (F.slice("near", F.greatest(begin, F.lit(0)) + 1, length) == F.col("words"))
    hits = (places.join(windows, "anchor", "left")
            .select("_row", "n_words", F.when(fits, F.struct((F.col("first") + begin).alias("a"), (F.col("first") + begin + length).alias("b"))).alias("span"),
                    F.when(fits, F.col("item_id")).alias("item_id"))
            .groupBy("_row").agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
                                 F.sort_array(F.collect_set("item_id")).alias("items")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end")), lambda acc, s: F.struct(
        (acc["sum"] + F.greatest(s["b"] - F.greatest(s["a"], acc["end"]), F.lit(0))).alias("sum"), F.greatest(acc["end"], s["b"]).alias("end")))["sum"]
    return hits.select(F.col("_row.key").alias(key), "n_words", covered.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       "items", (F.size("spans") > 0).alias("contaminated"))
