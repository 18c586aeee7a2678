"""Exact similarity join of shingle sets in the Jaccard metric, by pivots, regions and triangle-inequality windows.

Most documents lie at distance 1 from any pivot, so pivots picked from the whole
corpus cannot part them. Pivots are therefore elected among documents that can be
near each other at all:

1. The shingle universe is cut into cells, more cells than two linked sets can
   differ in shingles. Linked sets then agree wholly in some cells, and each set
   can leave out its most common cells and still share one with every partner.
2. All sets that agree in a cell form a group. The group elects the set with the
   most common cells as pivot, and each member's distance to it is measured.
   Members within the threshold are the pivot's region: they are linked with it and
   need no comparison with each other.
3. The others go on to elect more pivots. A region's members go with them only if
   the triangle inequality allows a link to one of the others, and it also bounds
   who is compared with whom. Groups that are connected by now are done. This
   repeats, with four times as many pivots each time, until no group is left.

Links within a region that its pivot already implies are left out; what remains
connects exactly the documents that chains of links connect.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefm.llm.components import components
from cinefm.llm.hash_tables import count_hashes, filter_of, may_hold, slot_of
from cinefm.llm.stored import stored
from cinefm.llm.words import SPACE_SEPARATED, mix, window_hashes, word_hashes
from cinefm.session import ship_package

_U = np.uint64
#: Sets whose sizes differ by less than this factor are cut into the same number of cells.
BAND = 1.6
#: Least bytes of a set's parity, which bounds its distance to another set before their shingles are compared.
PARITY_BYTES = 256
#: Texts whose sets a task holds at once.
SLICE = 500
#: Cells beyond the necessary number, as a share; as many of the most common ones are left out.
SPARE = 0.25


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text; a shorter text is one shingle, one without words has none."""
    for row, bounds, words in word_hashes(texts, SPACE_SEPARATED):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            yield row + i, np.unique(window_hashes(words[a:b], min(size, b - a))) if b > a else np.zeros(0, np.uint64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.slice(at, SLICE)


def set_digest(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + _U(len(shingles))], np.uint64)).view(np.int64)[0]) if len(shingles) else 0


def cells_of(shingles: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """(cells needed, hashes of all cells) for each band in which the set can meet a partner."""
    n, out = len(shingles), []
    bands = {int(math.log(m) / math.log(BAND) + 1e-9) for m in (n, n * 100 // percent)} if n else set()
    for band in sorted(bands):
        largest = math.floor(BAND ** (band + 1) + 1e-6)
        differ = (100 - percent) * 2 * largest // (100 + percent)  # shingles that linked sets of this band can differ in
        if differ:
            number = math.ceil((1 + SPARE) * (differ + 1))
            sums = np.zeros(number, np.uint64)
            np.add.at(sums, (((shingles >> _U(32)) * _U(number)) >> _U(32)).astype(np.int64), mix(shingles))
            out.append((differ + 1, mix(sums + np.arange(number, dtype=np.uint64) * _U(0x9E3779B97F4A7C15) + _U(band))))
    return out


def _summaries(docs: DataFrame, size: int, percent: int, text: str, key: str) -> DataFrame:
    """(key, n_shingles, node, cells): ``node`` is the set's digest; a task gives the cells of equal sets once."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _slices(batches):
            counts, nodes, cells = [], [], []
            for _, shingles in shingle_sets(batch.column(1), size):
                node = set_digest(shingles)
                own = [] if node in seen else [{"needed": k, "hashes": h.view(np.int64)} for k, h in cells_of(shingles, percent)]
                if len(seen) < 1_000_000:
                    seen.add(node)
                counts.append(len(shingles))
                nodes.append(node)
                cells.append(own)
            kind = pa.list_(pa.struct([("needed", pa.int32()), ("hashes", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(cells, kind)],
                                             [key, "n_shingles", "node", "cells"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        summarise, f"`{key}` {kind}, n_shingles bigint, node bigint, cells array<struct<needed: int, hashes: array<bigint>>>")


def _groups(summaries: DataFrame) -> DataFrame:
    """(cell, rank, node) for the rarest necessary cells of every set; the lower the rank, the more sets have its cells."""
    cells = summaries.where(F.size("cells") > 0).select("node", F.explode("cells").alias("c")).select("node", "c.needed", "c.hashes")
    flat = lambda column: [column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)]
    uses = summaries.sparkSession.sparkContext.broadcast(count_hashes(cells.select("hashes"), flat))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, out, nodes, ranks = batch.slice(at, 1000), [], [], []
                for node, needed, hashes in zip(*part.columns, strict=True):
                    own = hashes.values.to_numpy().view(np.uint64)
                    common = uses.value[slot_of(own)]
                    order = np.lexsort((own, common))[:needed.as_py()]
                    out.append(own[order])
                    ranks.append(np.full(len(order), round(-100 * np.log(common).mean())))
                    nodes.append(np.full(len(order), node.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), pa.array(np.concatenate(ranks).astype(np.int16)),
                                                  pa.array(np.concatenate(nodes))], ["cell", "rank", "node"])

    return cells.mapInArrow(choose, "cell bigint, rank smallint, node bigint")


def _first_pivots(groups: DataFrame) -> DataFrame:
    """(cell, rank, node, pivot): each member of a cell but the first, which is its pivot. Groups stream by, of any size."""

    def elect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_cell = last_node = last_pivot = 0
        begun = False
        for batch in batches:
            if not len(batch):
                continue
            cell, rank, node = (c.to_numpy() for c in batch.columns)
            head = np.concatenate([[not begun or cell[0] != last_cell], cell[1:] != cell[:-1]])
            again = ~head & (node == np.concatenate([[last_node], node[:-1]]))
            at = np.maximum.accumulate(np.where(head, np.arange(len(cell)), -1))
            pivot = np.where(at >= 0, node[np.maximum(at, 0)], last_pivot)
            begun, last_cell, last_node, last_pivot = True, cell[-1], node[-1], pivot[-1]
            out = ~head & ~again & (node != pivot)
            yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (cell, rank, node, pivot)], ["cell", "rank", "node", "pivot"])

    return (groups.repartition("cell").sortWithinPartitions("cell", "rank", "node")
            .mapInArrow(elect, "cell bigint, rank smallint, node bigint, pivot bigint"))


def _more_pivots(groups: DataFrame, pivots: int, reach: float) -> DataFrame:
    """Pair the members of each cell with its first ``pivots`` members.

    ``groups`` has (cell, rank, node, least, most, root); ``least`` and ``most``
    bound the distance to the cell's first pivot. Members that are connected
    already (equal ``root``) or too far apart by those bounds are not paired.
    Returns the same columns with ``pivot``; a row without one is a member that
    has not been a pivot yet.
    """
    names = ["cell", "rank", "node", "least", "most", "root"]

    def elect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not len(batch):
                continue
            columns = [c.to_numpy() for c in batch.columns]
            old = 0 if kept is None else len(kept[0])
            columns = columns if kept is None else [np.concatenate(x) for x in zip(kept, columns, strict=True)]
            cell, _, node, least, most, root = columns
            heads = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            head = np.repeat(heads, np.diff(np.append(heads, len(cell))))
            place = np.arange(len(cell)) - head
            place_new = np.where(np.arange(len(cell)) >= old, place, -1)
            for r in range(min(pivots, int(place.max()))):
                at = np.flatnonzero(place_new > r)
                other = head[at] + r
                near = (least[at] <= most[other] + reach) & (least[other] <= most[at] + reach) & (root[at] != root[other])
                at, other = at[near], other[near]
                yield pa.RecordBatch.from_arrays([*(pa.array(x[at]) for x in columns), pa.array(node[other])], [*names, "pivot"])
            at = np.flatnonzero(place_new >= pivots)
            yield pa.RecordBatch.from_arrays([*(pa.array(x[at]) for x in columns), pa.nulls(len(at), pa.int64())], [*names, "pivot"])
            last = slice(heads[-1], min(heads[-1] + pivots, len(cell)))
            kept = [x[last] for x in columns]

    return (groups.select(*names).repartition("cell").sortWithinPartitions("cell", "rank", "node").mapInArrow(
        elect, "cell bigint, rank smallint, node bigint, least double, most double, root bigint, pivot bigint"))


def _parity(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit: two parities differ in no more bits than the sets in shingles.

    Larger sets have more bits, at least two for each shingle, so that the bound stays sharp.
    """
    bits = max(PARITY_BYTES * 8, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> _U(20) & _U(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _parity_distance(a: bytes, b: bytes) -> int:
    """Bits in which two parities differ; the longer one is folded to the length of the other."""
    words = min(len(a), len(b)) // 8
    a, b = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, words)) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum(dtype=np.int64))


def _sets_of(docs: DataFrame, nodes: DataFrame, size: int, text: str) -> DataFrame:
    """(node, n, parity, shingles) of the sets that ``nodes`` names and of few others."""
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(nodes, "node"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _slices(batches):
            nodes, sizes, parities, sets = [], [], [], []
            for _, shingles in shingle_sets(batch.column(0), size):
                node = set_digest(shingles)
                if node not in seen and may_hold(wanted.value, np.array([node], np.int64).view(np.uint64))[0]:
                    seen.add(node)
                    nodes.append(node)
                    sizes.append(len(shingles))
                    parities.append(_parity(shingles))
                    sets.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(parities, pa.binary()),
                                              pa.array(sets, pa.binary())], ["node", "n", "parity", "shingles"])

    return docs.select(text).mapInArrow(collect, "node bigint, n bigint, parity binary, shingles binary").dropDuplicates(["node"])


def _only(sets: DataFrame, pairs: DataFrame, column: str) -> DataFrame:
    """The sets that ``column`` of ``pairs`` names and few others, so that a join need not shuffle them all."""
    wanted = sets.sparkSession.sparkContext.broadcast(filter_of(pairs, column))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted.value, batch.column("node").to_numpy().view(np.uint64))))

    return sets.mapInArrow(choose, sets.schema)


def _measure(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, pivot, inside, least, most): whether a pair is linked, and bounds of its distance.

    Shingles are compared only where sizes and parities allow a link; there the bounds are equal.
    """

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parities = zip(*(batch.column(c).to_pylist() for c in ("parity", "parity_b")), strict=True)
            n, m = (batch.column(c).to_numpy() for c in ("n", "n_b"))
            differ = np.maximum([_parity_distance(a, b) for a, b in parities], np.abs(n - m))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("pivot"), pa.array(2 * differ / (n + m + differ))],
                                             ["node", "pivot", "least"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, far = [], []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = int(np.isin(a, b, assume_unique=True).sum())
                together = len(a) + len(b) - both
                linked.append(both * 100 >= together * percent)
                far.append(1 - both / together)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(far, pa.float64())],
                                             ["node", "pivot", "inside", "least"])

    small, whole = sets.select("node", "n", "parity"), sets.select("node", "shingles")
    bounded = stored(pairs.join(small, "node").join(small.toDF("pivot", "n_b", "parity_b"), "pivot")
                     .mapInArrow(bound, "node bigint, pivot bigint, least double"), "bounds")
    near = F.col("least") <= 1 - percent / 100 + 1e-9
    close = bounded.where(near).select("node", "pivot")
    far = bounded.where(~near).select("node", "pivot", F.lit(False).alias("inside"), "least", F.lit(1.0).alias("most"))
    if close.isEmpty():
        return far
    exact = (close.join(_only(whole, close, "node"), "node").join(_only(whole, close, "pivot").toDF("pivot", "others"), "pivot")
             .select("node", "pivot", "shingles", "others").mapInArrow(measure, "node bigint, pivot bigint, inside boolean, least double"))
    return exact.withColumn("most", F.col("least")).unionByName(far)


def similar_groups(docs: DataFrame, percent: int = 80, size: int = 5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component) for every row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. ``component`` is the
    smallest key that links reach, the own one included. A text of fewer words
    is one shingle; a null text or one without words has none and is linked with
    nothing. Letters A-Z match a-z. Rows that repeat a key are separate
    documents with the same name; null keys are never smallest unless alone.
    """
    ship_package(docs.sparkSession)
    summaries = stored(_summaries(docs, size, percent, text, key), "shingle-sets")
    reach = 1 - percent / 100 + 1e-9
    elected = stored(_first_pivots(_groups(summaries)), "regions")
    members = elected.select("node").unionByName(elected.select(F.col("pivot").alias("node")))
    sets = stored(_sets_of(docs, members, size, text), "compared-sets")
    measured = stored(_measure(elected.select("node", "pivot").distinct(), sets, percent), "distances")
    roots = components(measured.where("inside").select(F.col("node").alias("a"), F.col("pivot").alias("b")))
    # A region's members go on only where one of the others may be near enough to them.
    placed = elected.join(measured, ["node", "pivot"])
    nearest = placed.where("not inside").groupBy("cell").agg(F.min("least").alias("nearest"))
    waiting = placed.join(nearest, "cell").where(~F.col("inside") | (F.col("most") >= F.col("nearest") - reach))
    pivots = 4
    while True:
        waiting = (waiting.select("cell", "rank", "node", "least", "most").join(roots, "node", "left")
                   .withColumn("root", F.coalesce("root", "node")))
        apart = waiting.groupBy("cell").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r < s").select("cell")
        elected = stored(_more_pivots(waiting.join(apart, "cell"), pivots, reach), "regions")
        if elected.isEmpty():
            break
        measured = _measure(elected.where("pivot is not null").select("node", "pivot").distinct(), sets, percent)
        found = stored(measured.where("inside").select(F.col("node").alias("a"), F.col("pivot").alias("b")), "links")
        if not found.isEmpty():
            roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found))
        waiting = elected.where("pivot is null")
        pivots *= 4
    named = summaries.select(key, "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min(key).alias("component"))
    return (named.join(least, "root", "left")
            .select(key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col(key)).alias("component")))
