"""Allow and block rules for URLs, matched all at once by one bit-parallel automaton.

Every rule is a host and a path start, such as ``example.com/en/``. It fits
that host and all its subdomains. The rules become globs, and all globs are
packed into the bits of a few 64-bit words (Shift-And). One pass over a URL
moves every glob's states with a shift and two masks per byte; a batch of URLs
moves together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefm.session import ship_package

#: In a glob: any run of bytes without a slash, and any run of bytes.
WITHIN_HOST, ANYTHING = "*", "**"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for all URLs whose host and path fit ``pattern``, e.g. ``net/es/``."""

    verdict: str
    pattern: str

    def globs(self) -> list[str]:
        return [self.pattern + ANYTHING, f"{WITHIN_HOST}.{self.pattern}{ANYTHING}"]


class GlobAutomaton:
    """All globs as one automaton: state j of a glob is one bit, set once its first j letters have matched."""

    def __init__(self, globs: list[str]):
        letters, loops, starts, ends = [], [], [], []  # by bit
        for glob in globs:
            starts.append(len(letters))
            letters.append(None)
            loops.append(None)
            for part in glob.replace(ANYTHING, "\0").replace(WITHIN_HOST, "\1").encode():
                if part < 2:
                    loops[-1] = ANYTHING if part == 0 or loops[-1] == ANYTHING else WITHIN_HOST
                else:
                    letters.append(part)
                    loops.append(None)
            ends.append(len(letters) - 1)
        self.words = max(1, -(-len(letters) // 64))
        self.ends = ends
        self.start = np.zeros(self.words, np.uint64)
        self.enter = np.zeros((256, self.words), np.uint64)  # states that a byte leads into
        self.stay = np.zeros((256, self.words), np.uint64)  # states that a byte lets stand, by a wildcard
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
        for bit, (letter, loop) in enumerate(zip(letters, loops, strict=True)):
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if letter is not None:
                self.enter[letter, word] |= mask
            if loop:
                self.stay[:, word] |= mask
            if loop == WITHIN_HOST:
                self.stay[ord("/"), word] &= ~mask

    def match(self, texts: list[str]) -> np.ndarray:
        """Boolean (texts x globs): whether the glob fits the whole text."""
        raw = [t.encode() for t in texts]
        size = np.array([len(t) for t in raw], np.int64)
        order = np.argsort(-size, kind="stable")
        begin = np.concatenate([[0], np.cumsum(size)[:-1]]).astype(np.int64)[order]
        data, size = np.frombuffer(b"".join(raw), np.uint8), size[order]
        state = np.tile(self.start, (len(raw), 1))
        for i in range(int(size.max(initial=0))):
            live = int(np.searchsorted(-size, -i, "left"))  # texts longer than i come first
            now, byte = state[:live], data[begin[:live] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.enter[byte]) | (now & self.stay[byte])
        hits = np.empty((len(raw), len(self.ends)), bool)
        for k, bit in enumerate(self.ends):
            hits[order, k] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return hits


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substr(url, at + F.lit(3))), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each URL.

    The longest fitting rule decides, the earlier one on a tie. Where none fits,
    also for a null URL or one without ``://``, rule is null and the verdict is
    ``default``. Rows stay as they are, repeated ones included; columns of
    ``pages`` that are named like a new one are replaced.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: -len(r.pattern))
    out = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not ranked:
        return out.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    globs = [g for r in ranked for g in r.globs()]

    @F.pandas_udf("int")
    def first_rule(urls: pd.Series) -> pd.Series:
        fits = GlobAutomaton(globs).match(urls.tolist()).reshape(len(urls), len(ranked), 2).any(2)
        return pd.Series(np.where(fits.any(1), fits.argmax(1) + 1, 0)).astype("int32")

    names = F.array(*[F.lit(r.pattern) for r in ranked])
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked])
    return (out.withColumn("_rule", first_rule(F.concat("host", "path")))
            .withColumn("rule", F.when(F.col("_rule") > 0, F.get(names, F.col("_rule") - 1)))
            .withColumn("verdict", F.when(F.col("_rule") > 0, F.get(verdicts, F.col("_rule") - 1)).otherwise(default))
            .drop("_rule"))
