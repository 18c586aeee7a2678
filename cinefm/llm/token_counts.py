"""Token counts of whole texts for a byte-level BPE vocabulary, without making token ids per text.

BPE never merges across pre-tokens, so a text has as many tokens as its
pre-tokens have pieces. Each distinct pre-token of the corpus is encoded once.
Texts carry only pre-token frequencies, which are joined to the piece counts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefm.llm.stored import stored
from cinefm.session import ship_package

#: Most frequent pre-tokens whose piece counts every task holds (a few MB); all others are joined.
FREQUENT = 200_000
#: Distinct pre-tokens that a task counts before it hands them on.
PENDING = 500_000

# Letters up to U+024F. Texts of these, digits, ASCII punctuation and plain white space split by one short pattern.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_UNCOMMON = re.compile(f"[^{_LETTERS}\t\n\r -~]")
_COMMON_SPLIT = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")

_OPEN: dict = {}


class PreTokens:
    """Splits texts as the vocabulary file does; special tokens inside a text stay whole."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(sorted(special, key=len, reverse=True)) + ")") if special else None

    @classmethod
    def of(cls, path: str) -> PreTokens:
        """The one of this Python worker."""
        if path not in _OPEN:
            _OPEN[path] = cls(path)
        return _OPEN[path]

    def split(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        if _UNCOMMON.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return _COMMON_SPLIT.findall(text)

    def pieces(self, pre_tokens: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch(pre_tokens, add_special_tokens=False)]


def piece_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """(pre_token, uses, pieces) for each distinct pre-token of all texts."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre, uses = PreTokens.of(tokenizer), Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(list(uses), pa.string()), pa.array(uses.values(), pa.int64())],
                                                  ["pre_token", "uses"])
        for batch in batches:
            for value in batch.column(0):
                uses.update(pre.split(value.as_py() or ""))
                if len(uses) > PENDING:
                    yield rows()
                    uses.clear()
        yield rows()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre = PreTokens.of(tokenizer)
        for batch in batches:
            yield batch.append_column("pieces", pa.array(pre.pieces(batch.column(0).to_pylist()), pa.int32()))

    return (docs.select(text).mapInArrow(count, "pre_token string, uses bigint")
            .groupBy("pre_token").agg(F.sum("uses").alias("uses"))
            .mapInArrow(encode, "pre_token string, uses bigint, pieces int"))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text", key: str = "doc_id",
                 frequent: int = FREQUENT) -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) for every row of ``docs``, repeated keys and null keys included.

    ``tokenizer`` is the path of a vocabulary file on every machine. No begin,
    end or other special token is added. A null text counts as an empty one,
    with no tokens.
    """
    ship_package(docs.sparkSession)
    counts = stored(piece_counts(docs, tokenizer, text), "piece-counts")
    top = counts.orderBy(F.desc("uses"), "pre_token").limit(frequent).select("pre_token", "pieces").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(
        dict(zip(top["pre_token"].to_pylist(), top["pieces"].to_pylist(), strict=True)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre, sizes = PreTokens.of(tokenizer), known.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                n_known, rare, times = [], [], []
                for value in part.column(1):
                    total, others = 0, {}
                    for token, n in Counter(pre.split(value.as_py() or "")).items():
                        if token in sizes:
                            total += n * sizes[token]
                        else:
                            others[token] = n
                    n_known.append(total)
                    rare.append(list(others))
                    times.append(list(others.values()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_known, pa.int64()), pa.array(rare, pa.list_(pa.string())),
                     pa.array(times, pa.list_(pa.int64()))], ["_row", "_known", "_rare", "_times"])

    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                                F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")).alias("_row"), text)
    schema = f"_row {rows.schema['_row'].dataType.simpleString()}, _known bigint, _rare array<string>, _times array<bigint>"
    measured = rows.mapInArrow(measure, schema)
    # A text's first row has the tokens of its frequent pre-tokens, and each rare pre-token has a row of its own.
    parts = measured.select("_row", F.explode(F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("pre_token"), F.col("_known").alias("n"))),
        F.arrays_zip(F.col("_rare").alias("pre_token"), F.col("_times").alias("n")))).alias("p")).select("_row", "p.*")
    return (parts.join(counts.select("pre_token", "pieces"), "pre_token", "left")
            .groupBy("_row").agg(F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
            .select(F.col("_row.key").alias(key), "_row.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
