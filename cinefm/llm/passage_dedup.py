"""Long passages that repeat within or across documents, found with a sparse suffix array.

Of all suffixes of a text, only those stay that start at the smallest hash of a short
word run within some window of the wanted length. The choice depends on the words
alone, so equal passages keep the same suffixes. Sorted by their words, suffixes that
share a passage come to stand together. Neighbours are compared and their matches
extended to the right and to the left.

Suffixes are sorted by what follows, so among three or more with the same run, one that
fits on the right only can stand between two that match on both sides. Where that is
possible, the windows of all suffixes with that run are also grouped by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefm.llm.hash_tables import filter_of, may_hold
from cinefm.llm.stored import stored
from cinefm.llm.words import SPACE_SEPARATED, mix, window_hashes, word_hashes
from cinefm.session import ship_package

_U = np.uint64
#: Words of the runs that suffixes start with.
RUN = 20
#: Stretches that a task remembers, to send the words of equal ones only once.
_REMEMBERED = 1 << 20


def smallest_runs(runs: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` values in a row the place of the smallest one, the last one on a tie."""
    views = np.lib.stride_tricks.sliding_window_view(runs[::-1], window)
    return (len(runs) - 1 - (np.arange(len(views)) + views.argmin(1)))[::-1]


def _suffixes(row: int, bounds: np.ndarray, words: np.ndarray, min_words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, first word, run hashes, first window of each stretch, its suffix) of each text of a block that is long enough.

    A stretch is a row of windows with the same smallest run, where its suffix starts.
    """
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if b - a >= min_words:
            runs = window_hashes(words[a:b], RUN)
            places = smallest_runs(runs, min_words - RUN + 1)
            heads = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
            yield row + i, a, runs, heads, places[heads]


def _windows(runs: np.ndarray, min_words: int) -> np.ndarray:
    """Hashes of every ``min_words`` words in a row, from those of the runs that cover them."""
    n = len(runs) - (min_words - RUN)
    h = np.zeros(n, np.uint64)
    for at in (*range(0, min_words - RUN, RUN), min_words - RUN):
        h = mix(h * _U(0x9FB21C651E98DF25) + runs[at:at + n])
    return h


def _pack(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, way: int) -> list[bytes]:
    """The top halves of the hashes of ``sizes`` words from each start on, read forwards or backwards."""
    ends = np.cumsum(sizes)
    at = np.repeat(starts, sizes) + way * (np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes))
    data = (words[at] >> _U(32)).astype(np.uint32).tobytes()
    return [data[4 * (end - n):4 * end] for end, n in zip(ends.tolist(), sizes.tolist(), strict=True)]


def _unpack(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of words in each row and the words themselves, with zeros up to ``width``."""
    sizes = pc.binary_length(column).to_numpy() // 4
    words = np.zeros((len(column), width), np.uint32)
    words[np.arange(width) < sizes[:, None]] = np.frombuffer(b"".join(column.to_pylist()), np.uint32)
    return sizes, words


def _in_common(sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How many words each row has in common with the next one, from the first on."""
    equal = np.pad(words[1:] == words[:-1], ((0, 0), (0, 1)))
    return np.minimum(equal.argmin(1), np.minimum(sizes[1:], sizes[:-1]))


def compare_neighbours(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """(run, key, start, end, least, most) for the matches of sorted suffixes with their neighbours.

    Rows with a ``run`` are no matches: they name runs whose suffixes may match others than
    their neighbours, or that reach the edge of a batch.
    """
    room = min_words - RUN
    for batch in batches:
        if not len(batch):
            continue
        run, place, low, high = (batch.column(c).to_numpy() for c in ("run", "place", "low", "high"))
        (n_left, before), (n_right, after) = (_unpack(batch.column(c), room) for c in ("before", "after"))
        left, right, single = _in_common(n_left, before), _in_common(n_right, after), low == high
        # A suffix of a repeated row is no match of itself.
        found = (run[1:] == run[:-1]) & (left + right >= room) & ~(single[1:] & single[:-1] & (low[1:] == low[:-1]))
        whole = ~single
        for own, other in ((0, 1), (1, 0)):
            at = np.flatnonzero(found & single[own:len(run) - other])
            me, you = at + own, at + other
            whole[me] |= (left[at] == n_left[me]) & (right[at] == n_right[me])
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(at), pa.int64()), batch.column("key").take(pa.array(me)), pa.array((place[me] - left[at]).astype(np.int32)),
                 pa.array((place[me] + RUN + right[at]).astype(np.int32)), *(batch.column(c).take(pa.array(you)) for c in ("least", "most"))],
                ["run", "key", "start", "end", "least", "most"])
        crowded = (run == run[0]) | (run == run[-1])
        crowded[2:] |= run[2:] == run[:-2]
        crowded[:-2] |= run[2:] == run[:-2]
        rest = np.unique(run[crowded & ~whole])
        none = [pa.nulls(len(rest), batch.schema.field(c).type) for c in ("key", "place", "place", "least", "most")]
        yield pa.RecordBatch.from_arrays([pa.array(rest), *none], ["run", "key", "start", "end", "least", "most"])


def list_windows(batches: Iterator[pa.RecordBatch], min_words: int, runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(key, place, low, high, least, most, window) for every window around the suffixes whose run the filter ``runs`` holds."""
    room = min_words - RUN
    for batch in batches:
        batch = batch.filter(pa.array(may_hold(runs, batch.column("run").to_numpy().view(np.uint64)), pa.bool_()))
        if not len(batch):
            continue
        sides = []
        for name in ("before", "after"):
            size, words = _unpack(batch.column(name), room)
            h = np.zeros((len(batch), room + 1), np.uint64)
            for i in range(room):
                h[:, i + 1] = mix(h[:, i] * _U(0x9FB21C651E98DF25) + words[:, i] + _U(1))
            sides.append((h, np.arange(room + 1) <= size[:, None]))
        # A window has some words before the run, and after it as many as are left.
        (before, has_before), (after, has_after) = sides
        run = batch.column("run").to_numpy().view(np.uint64)
        window = mix(before * _U(0xD6E8FEB86659FD93) + after[:, ::-1] + run[:, None])
        row, lead = np.nonzero(has_before & has_after[:, ::-1])
        own = batch.select(["key", "low", "high", "least", "most"]).take(pa.array(row))
        place = (batch.column("place").to_numpy()[row] - lead).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(place), pa.array(window[row, lead].view(np.int64))], [*own.schema.names, "place", "window"])


def repeated_passages(docs: DataFrame, min_words: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, start, end, partner) for every passage of ``min_words`` words or more that stands elsewhere too.

    ``start`` and ``end`` are word numbers from 0, the end excluded; overlapping
    matches of a document are joined into one passage. ``partner`` is the key of
    another document with a match there, or the document's own if it only repeats
    itself. Letters A-Z match a-z. Null and short texts have no passages; rows that
    share a key count as one document, so a repeated row is not a repeat of itself.
    """
    if min_words < RUN:
        raise ValueError(f"passages need at least {RUN} words")
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_hashes(batch.column(0), SPACE_SEPARATED):
                found = [runs[places].view(np.int64) for _, _, runs, _, places in _suffixes(*block, min_words)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["run"])

    runs = docs.select(text).mapInArrow(select, "run bigint").groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    wanted = context.broadcast(filter_of(stored(runs, "repeated-runs"), "run"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_REMEMBERED, np.uint64)
        for batch in batches:
            for block in word_hashes(batch.column(1), SPACE_SEPARATED):
                found = []
                for row, first, runs, heads, places in _suffixes(*block, min_words):
                    repeated = may_hold(wanted.value, runs[places])
                    if not repeated.any():
                        continue
                    windows = _windows(runs, min_words)
                    size = np.diff(np.append(heads, len(windows)))
                    within = (np.arange(len(windows)) - np.repeat(heads, size)).astype(np.uint64)
                    digest = mix(np.add.reduceat(mix(windows + within), heads) + size.astype(np.uint64))
                    before, after = places - heads, heads + size + (min_words - 1 - RUN) - places
                    rows = np.full(len(places), row)
                    found.append([x[repeated] for x in (rows, places + first, places, digest, runs[places], before, after)])
                if not found:
                    continue
                rows, at, places, digest, runs, before, after = map(np.concatenate, zip(*found, strict=True))
                slot = (digest & _U(_REMEMBERED - 1)).astype(np.int64)
                fresh = seen[slot] != digest
                seen[slot] = digest
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(places.astype(np.int32)), pa.array(digest.view(np.int64)), pa.array(runs.view(np.int64)),
                     pa.array(before.astype(np.int32)), pa.array(after.astype(np.int32)), pa.array(_pack(block[2], at - 1, before * fresh, -1), pa.binary()),
                     pa.array(_pack(block[2], at + RUN, after * fresh, 1), pa.binary())],
                    ["key", "place", "stretch", "run", "n_before", "n_after", "before", "after"])

    kind = docs.schema[key].dataType.simpleString()
    stretches = docs.select(key, text).mapInArrow(
        cut, f"key {kind}, place int, stretch bigint, run bigint, n_before int, n_after int, before binary, after binary")
    stretches = stored(stretches, "stretches")
    # Equal stretches become one row, whatever their number; those at more than one place repeat as a whole.
    own = F.xxhash64("key", "place")
    alike = stored(stretches.groupBy("stretch").agg(
        F.any_value("key").alias("key"), F.any_value("place").alias("place"), F.min(own).alias("low"), F.max(own).alias("high"),
        F.min("key").alias("least"), F.max("key").alias("most"), F.any_value("run").alias("run"), F.max("before").alias("before"),
        F.max("after").alias("after")), "distinct-stretches")
    several = stretches.join(alike.where("low != high").select("stretch", "least", "most"), "stretch").select(
        "key", (F.col("place") - F.col("n_before")).alias("start"), (F.col("place") + F.col("n_after") + RUN).alias("end"), "least", "most")
    order = ["run", "after", "before"]
    near = stored(alike.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: compare_neighbours(batches, min_words), f"run bigint, key {kind}, start int, end int, least {kind}, most {kind}"), "neighbours")
    matches = near.where("run is null").select("key", "start", "end", F.least("key", "least").alias("least"), F.greatest("key", "most").alias("most"))
    crowded = context.broadcast(filter_of(near.where("run is not null"), "run"))
    each = alike.mapInArrow(lambda batches: list_windows(batches, min_words, crowded.value),
                            f"key {kind}, low bigint, high bigint, least {kind}, most {kind}, place int, window bigint")
    # A window of a stretch at one place only repeats if another stretch has it at another place.
    here = lambda side: F.when(F.col("low") == F.col("high"), F.xxhash64("key", "place")).otherwise(F.col(side))
    shared = each.groupBy("window").agg(F.min(here("low")).alias("low"), F.max(here("high")).alias("high"), F.min("least").alias("least"),
                                        F.max("most").alias("most")).where("low != high").select("window", "least", "most")
    single = each.where("low = high").select("window", "key", F.col("place").alias("start")).join(shared, "window").select(
        "key", "start", (F.col("start") + min_words).alias("end"), "least", "most")
    partner = F.when(F.col("least").eqNullSafe(F.col("key")), F.col("most")).otherwise(F.col("least"))
    spans = several.unionByName(matches).unionByName(single).select(F.col("key").alias(key), "start", "end", partner.alias("partner"))
    own = Window.partitionBy(key).orderBy("start", "end")
    reached = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.distinct().withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("passage", F.sum("new").over(own))
    return numbered.groupBy(key, "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("partner").alias("partner")).drop("passage")
