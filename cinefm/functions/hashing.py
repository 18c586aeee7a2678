"""Seeded, partition-independent random draws.

A draw is keyed by text: the md5 of the parts joined by ':'. Its first 13
hex digits, read as an integer, give a 52-bit sort key; divided by 2^52 they
give a uniform value in [0, 1). The same parts give the same draw on any
partitioning, any number of executors and any retry of a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2 ** 52)


def _text(parts) -> Column:
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def draw_key(*parts) -> Column:
    """Integer of the first 13 hex digits of md5('p1:p2:...'), as a bigint."""
    return F.conv(F.substring(F.md5(_text(parts)), 1, 13), 16, 10).cast("bigint")


def uniform01(*parts) -> Column:
    """A uniform draw in [0, 1) keyed by the parts."""
    return draw_key(*parts).cast("double") / F.lit(_TWO_POW_52)
