"""Numerically stable logistic expressions for classification mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(score: Column) -> Column:
    """1 / (1 + exp(-score)) without overflow: +1000 gives 1 and -1000 gives 0."""
    pos = F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
    e = F.exp(score)
    neg = e / (F.lit(1.0) + e)
    return F.when(score >= 0, pos).otherwise(neg)


def logistic_multiplier(y: Column, score: Column) -> Column:
    """g = -y / (1 + exp(y * score)), the logistic-loss derivative in the score.

    Written as -y * sigmoid(-y * score), so a margin of +1000 gives 0 and a
    margin of -1000 gives -y, never NaN.
    """
    return -y * sigmoid(-y * score)


def clipped_logloss(y: Column, p: Column, eps: float = 1e-12) -> Column:
    """-ln(p) for y = +1 and -ln(1 - p) for y = -1, with p clipped to [eps, 1 - eps]."""
    pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return F.when(y > 0, -F.log(pc)).otherwise(-F.log(F.lit(1.0) - pc))
