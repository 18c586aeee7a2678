"""Tables of a fixed size over 64-bit hashes, made on the cluster and small enough to send to every task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTERS = 1 << 17
FILTER_BITS = 1 << 26


def count_hashes(texts: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]], counters: int = COUNTERS) -> np.ndarray:
    """Uses of all hashes of a one-column frame, summed in ``counters`` slots by their top bits.

    Hashes that share a slot share its sum, so a slot is an upper bound. That is
    enough to rank hashes by rarity: any fixed order keeps a prefix filter exact.
    """
    shift = np.uint64(64 - (counters.bit_length() - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(counters, np.int64)
        for batch in batches:
            for found in hashes(batch.column(0)):
                sums += np.bincount((found >> shift).astype(np.int64), minlength=counters)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(sums[slots])], ["slot", "uses"])

    rows = texts.mapInArrow(count, "slot int, uses bigint").groupBy("slot").agg(F.sum("uses").alias("uses")).toArrow()
    table = np.zeros(counters, np.int64)
    table[rows["slot"].to_numpy()] = rows["uses"].to_numpy()
    return table


def slot_of(hashes: np.ndarray, counters: int = COUNTERS) -> np.ndarray:
    """Where ``count_hashes`` counts these hashes."""
    return (hashes >> np.uint64(64 - (counters.bit_length() - 1))).astype(np.int64)


def filter_of(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit table that ``may_hold`` tests: false only for hashes that ``column`` (bigint) does not have."""
    low = F.col(column).bitwiseAND(F.lit(bits - 1))
    rows = (hashes.groupBy(F.shiftright(low, 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("mask")).toArrow())
    table = np.zeros(bits // 64, np.int64)
    table[rows["word"].to_numpy()] = rows["mask"].to_numpy()
    return table.view(np.uint64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = hashes & np.uint64(len(table) * 64 - 1)
    return (table[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) == 1
