"""Exact k-means over vectors with integer components, by progressive search in Walsh-Hadamard order.

The transform multiplies every squared distance by the vector length, so
distances can be summed from its coefficients. Coarse coefficients, which follow
the broad shape of a vector, come first. The centroid that looks nearest after
those is measured in full, and every centroid whose partial distance is already
larger drops out. Only those that may still win get all their coefficients. All
numbers are integers, so ties are exact and no result depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefm.llm.stored import stored
from cinefm.session import ship_package



def largest_component(size: int) -> int:
    """The largest absolute value of scaled components for which summed squares of transformed differences fit 64 bits."""
    return (1 << 30) // size - 1


def hadamard(n: int) -> np.ndarray:
    """The n x n matrix of +1 and -1 with rows from coarse (few sign changes) to fine. ``n`` is a power of two."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < n:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (the smaller one of a tie) and its squared distance, times the vector length.

    Both arguments are transformed, one row each.
    """
    n, size = vectors.shape
    partial = np.zeros((n, len(centroids)), np.int64)

    def add(rows: np.ndarray | slice, c: int | np.ndarray, a: int, b: int) -> np.ndarray:
        gap = vectors[rows, a:b] - centroids[c, a:b]
        return np.einsum("ij,ij->i", gap, gap)

    steps = [0, *(s for s in (size // 8, size // 4, size // 2) if s), size]
    for c in range(len(centroids)):
        partial[:, c] = add(slice(None), c, 0, steps[1])
    lead = partial.argmin(axis=1)
    limit = partial[np.arange(n), lead] + add(slice(None), lead, steps[1], size)
    for a, b in zip(steps[1:-1], steps[2:], strict=True):
        for c in range(len(centroids)):
            live = np.flatnonzero(partial[:, c] <= limit)
            partial[live, c] += add(live, c, a, b)
    # A centroid that dropped out holds a partial sum above the limit, so it cannot be the smallest.
    best = partial.argmin(axis=1)
    return best, partial[np.arange(n), best]


@dataclass
class Clusters:
    """Rows of vectors with ``cluster`` and ``distance`` (squared), the final centroids, and the summed distance of each cluster."""

    members: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def usable_vectors(vectors: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """Rows whose vector has ``size`` components, none null, NaN or infinite, with ``q``: floor(scale * x) for each component x."""
    x = F.col(vector).cast("array<double>")
    good = (F.size(x) == size) & F.forall(x, lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)))
    return vectors.where(F.coalesce(good, F.lit(False))).withColumn("q", F.transform(x, lambda e: F.floor(e * scale)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 0, size: int = 64, scale: int = 1024,
                    key: str = "vec_id", vector: str = "embedding") -> Clusters:
    """Group vectors by Lloyd's algorithm on components ``floor(scale * x)``.

    Rows that ``usable_vectors`` rejects are left out; one with a component
    beyond ``largest_component`` after scaling stops the job with an error. The first
    centroids are the ``k`` vectors with the smallest sha256 of ``seed:key``, in
    that order, or all if there are fewer. A row with a null key is never among
    them. Every round moves a centroid to the floor of its vectors' mean; one
    without vectors stays. Repeated rows count as often as they stand there.
    Only sums per cluster and task leave the tasks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable_vectors(vectors.select(F.col(key).alias("key"), F.col(vector).alias("v")), "v", size, scale)
    limit = largest_component(size)
    fits = F.forall("q", lambda e: F.abs(e) <= limit)
    rows = rows.select("key", F.when(fits, F.col("q").cast("array<int>")).otherwise(
        F.raise_error(F.lit(f"a vector has a component beyond {limit} after scaling"))).alias("q"))
    rows = stored(rows, "vectors")
    start = (rows.where(F.col("key").isNotNull()).select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256).alias("h"), "q")
             .orderBy("h", "q").limit(k).collect())
    centroids = [list(r["q"]) for r in start]
    basis = hadamard(size)

    def search(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = _matrix(column, size)
        best, distance = nearest(found @ basis.T, np.array(centroids, np.int64) @ basis.T)
        return found, best, distance // size

    def totals() -> dict[int, tuple[list[int], int, int]]:
        """Per cluster with vectors: summed components, number of vectors, summed distance."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), size + 2), np.int64)
            for batch in batches:
                found, best, distance = search(batch.column(0))
                for c in range(len(centroids)):
                    mine = best == c
                    sums[c] += [*found[mine].sum(axis=0), mine.sum(), distance[mine].sum()]
            cluster, place = np.indices(sums.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, place, sums.ravel())], ["cluster", "place", "total"])

        found = (rows.select("q").mapInArrow(add_up, "cluster bigint, place bigint, total bigint").groupBy("cluster", "place")
                 .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
        sums = np.zeros((len(centroids), size + 2), object)
        for cluster, place, total in found:
            sums[cluster, place] = int(total)
        return {c: (list(s[:size]), s[size], s[size + 1]) for c, s in enumerate(sums) if s[size]}

    for _ in range(rounds if centroids else 0):
        moved = {c: [total // n for total in sums] for c, (sums, n, _) in totals().items()}
        centroids = [moved.get(c, old) for c, old in enumerate(centroids)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = search(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance)], [key, "cluster", "distance"])

    kind = rows.schema["key"].dataType.simpleString()
    last = totals() if centroids else {}
    members = (rows if centroids else rows.limit(0)).mapInArrow(assign, f"`{key}` {kind}, cluster int, distance bigint")
    return Clusters(members, centroids, [last[c][2] if c in last else 0 for c in range(len(centroids))])
