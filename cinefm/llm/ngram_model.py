"""An interpolated modified Kneser-Ney language model of word triples, counted in Spark and read from disk by the workers.

The texts are read three times: triples are counted first, then pairs, then words.
How many different tokens stand before or after a pair needs no list of them:
each occurrence of a triple that occurs c times adds 1/c, which the counted
triples tell. So tasks send only hashes and sums. They send each hash range
one sorted, pre-summed array, and even the most frequent word is one entry per task.

Every range becomes one file in the shared folder. Scoring tasks map these
files into memory and look up only what they need, so a model may be larger
than a worker.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefm.llm.words import SPACE_SEPARATED, mix, word_hashes
from cinefm.session import new_work_dir, ship_package

_U = np.uint64
START, END = _U(1), _U(2)
#: Tokens that a task counts at once.
TOKENS = 250_000
#: Entries that a task gathers before it sums them.
PENDING = 600_000
#: Texts' bytes for each file of a model, about.
BYTES_PER_RANGE = 16 << 20
#: Entries of a file that share a slot of its index, on average.
PER_SLOT = 2

Table = tuple[str, ...]  # the file of each hash range, in order; an empty range has none


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, bounds, tokens, the token before each, the one before that): a text's words, then its end."""
    for row, bounds, words in word_hashes(texts, SPACE_SEPARATED):
        rows = len(bounds) - 1
        tokens = np.insert(words, bounds[1:], END)
        bounds = bounds + np.arange(rows + 1)
        before = np.empty_like(tokens)
        before[1:] = tokens[:-1]
        before[bounds[:-1]] = START
        first = np.empty_like(tokens)
        first[1:] = before[:-1]
        first[bounds[:-1]] = START
        yield row, bounds, tokens, before, first


def _joined(texts: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(tokens, the token before each, the one before that) of whole texts, about ``TOKENS`` tokens at a time."""
    pending, n = [], 0
    for column in texts:
        for _, _, *block in _tokens(column):
            pending.append(block)
            n += len(block[0])
            if n >= TOKENS:
                yield tuple(np.concatenate(x) for x in zip(*pending, strict=True))
                pending, n = [], 0
    if pending:
        yield tuple(np.concatenate(x) for x in zip(*pending, strict=True))


# Pairs and triples have hashes of 56 bits, which take less room when sorted; they fill the upper bits.
def _pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * _U(0x9FB21C651E98DF25) + token) & ~_U(255)


def _triple(first: np.ndarray, pair: np.ndarray) -> np.ndarray:
    return mix(first * _U(0xD6E8FEB86659FD93) + pair) & ~_U(255)


def _summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with their rows of counts added up."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    return hashes[heads], np.add.reduceat(counts[order], heads, axis=0) if len(heads) else counts[:0]


def _coded(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``counts``, and for each row its place among them in as few bytes as will do."""
    marks = np.zeros(len(counts), np.uint64)
    for column in counts.T:
        marks = mix(marks + np.ascontiguousarray(column).view(np.uint64) + _U(1))
    _, at, codes = np.unique(marks, return_index=True, return_inverse=True)
    return counts[at], codes.astype(np.min_scalar_type(len(at)))


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> _U(32)) * _U(ranges)) >> _U(32)


def _slot_of(hashes: np.ndarray, ranges: int, slots: int) -> np.ndarray:
    """The slot of each hash in the index of its range; slots follow the order of hashes."""
    return (((((hashes >> _U(32)) * _U(ranges)) & _U(0xFFFFFFFF)) * _U(slots)) >> _U(32)).astype(np.int64)


def _apart(values: np.ndarray) -> bytes:
    """The first bytes of all rows, then the second ones and so on: bytes of equal weight are alike, so shuffles compress them."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _together(data: pa.Scalar, width: int, kind: type) -> np.ndarray:
    """The rows, of ``width`` bytes each, that ``_apart`` took apart."""
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(width, -1).T).view(kind)


_SENT = ["part", "hashes", "codes", "counts"]


def _send(hashes: np.ndarray, counts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """A row for each hash range, with the steps between its hashes."""
    cuts, rows = np.searchsorted(_range_of(hashes, ranges), np.arange(ranges + 1)), []
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            distinct, codes = _coded(counts[a:b])
            rows.append((part, _apart(np.diff(hashes[a:b], prepend=_U(0))), _apart(codes), _apart(distinct)))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.binary() if k else pa.int32()) for k in range(4)], _SENT)


def _received(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = [], []
    for h, codes, distinct in zip(*(rows[c] for c in _SENT[1:]), strict=True):
        hashes.append(np.cumsum(_together(h, 8, np.uint64)[:, 0], dtype=np.uint64))
        distinct = _together(distinct, 8 * width, np.float64)
        kind = np.min_scalar_type(len(distinct))
        counts.append(distinct[_together(codes, kind.itemsize, kind)[:, 0]])
    hashes, counts = _summed(np.concatenate(hashes), np.concatenate(counts))
    return hashes, np.rint(counts).astype(np.int64)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of queries defined here as soon as they end, and not only when the driver collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _count(texts: DataFrame, folder: str, ranges: int, width: int, entries: Callable[..., tuple[np.ndarray, np.ndarray]],
           tell: Callable[[np.ndarray], list[int]], exact: bool = False) -> tuple[Table, np.ndarray]:
    """Add up the rows of ``width`` counts that ``entries`` gives for hashes, and write a file for each hash range.

    Files keep 32 bits of each hash besides its slot, or all bits if ``exact``.
    Returns the files and the sums of what ``tell`` says of each range's counts.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for tokens in _joined(batch.column(0) for batch in batches):
            held.append(entries(*tokens))
            if sum(len(hashes) for hashes, _ in held) > PENDING:
                held = [_summed(*(np.concatenate(x) for x in zip(*held, strict=True)))]
                if len(held[0][0]) > PENDING // 2:
                    yield _send(*held.pop(), ranges)
        if held:
            yield _send(*_summed(*(np.concatenate(x) for x in zip(*held, strict=True))), ranges)

    def write(rows: pa.Table) -> pa.Table:
        hashes, counts = _received(rows, width)
        slots = len(hashes) // PER_SLOT + 1
        starts = np.searchsorted(_slot_of(hashes, ranges, slots), np.arange(slots + 1)).astype(np.uint32)
        distinct, codes = _coded(counts)
        keys = hashes if exact else (hashes >> _U(8)).astype(np.uint32)
        path = f"{folder}/{rows['part'][0].as_py():06d}-{uuid.uuid4().hex}"  # an attempt of its own; only finished ones are named below
        file = pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.large_binary()) for x in (starts, keys, codes, distinct)],
                                          ["starts", "keys", "codes", "counts"])
        with pa.OSFile(path, "wb") as out, pa.ipc.new_file(out, file.schema) as writer:
            writer.write_batch(file)
        return pa.table({"part": rows["part"][:1], "path": [path], "said": [json.dumps([int(x) for x in tell(counts)])]})

    sent = texts.mapInArrow(gather, "part int, hashes binary, codes binary, counts binary").repartition(ranges, "part")
    with _shuffles_removed(texts.sparkSession):
        done = {r["part"]: r for r in sent.groupBy("part").applyInArrow(write, "part int, path string, said string").collect()}
    said = [json.loads(r["said"]) for r in done.values()] or [tell(np.zeros((0, width), np.int64))]
    return tuple(done[k]["path"] if k in done else "" for k in range(ranges)), np.sum(said, axis=0)


@lru_cache(maxsize=4)
def _open(table: Table, width: int, exact: bool) -> list[tuple[np.ndarray, ...] | None]:
    def arrays(path: str) -> tuple[np.ndarray, ...]:
        # Values of a column would be copies; its buffer is the mapped file itself.
        columns = pa.ipc.open_file(pa.memory_map(path)).get_batch(0).columns
        starts, keys, codes, counts = (c.buffers()[2].slice(0, int(np.frombuffer(c.buffers()[1], np.int64)[1])) for c in columns)
        counts = np.frombuffer(counts, np.int64).reshape(-1, width)
        return (np.frombuffer(starts, np.uint32), np.frombuffer(keys, np.uint64 if exact else np.uint32),
                np.frombuffer(codes, np.min_scalar_type(len(counts))), counts)
    return [arrays(path) if path else None for path in table]


def look_up(table: Table, hashes: np.ndarray, width: int, exact: bool = False) -> np.ndarray:
    """Counts of each hash, zeros for unknown ones."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
    hashes, back = hashes[new], np.empty(len(order), np.int64)
    back[order] = np.cumsum(new) - 1
    out = np.zeros((len(hashes), width), np.int64)
    cuts = np.searchsorted(_range_of(hashes, len(table)), np.arange(len(table) + 1))
    for file, a, b in zip(_open(table, width, exact), cuts[:-1], cuts[1:], strict=True):
        if file is None or a == b:
            continue
        starts, keys, codes, counts = file
        slot = _slot_of(hashes[a:b], len(table), len(starts) - 1)
        at, end = starts[slot].astype(np.int64), starts[slot + 1]
        wanted, rows = hashes[a:b] if exact else (hashes[a:b] >> _U(8)).astype(np.uint32), np.arange(a, b)
        while True:
            left = np.flatnonzero(at < end)
            at, end, wanted, rows = at[left], end[left], wanted[left], rows[left]
            if not len(at):
                break
            found = keys[at] == wanted
            out[rows[found]] = counts[codes[at[found]]]
            at = np.where(found, end, at + 1)
    return out[back]


@dataclass(frozen=True)
class NgramModel:
    """Files and totals of a model.

    ``triples`` has the uses of each triple. ``pairs`` has for each pair: its
    uses, how many tokens precede it, and how many follow it once, twice and more
    often. ``words`` has for each token: its uses, how many tokens precede the
    pairs that it begins, in all, how many of these pairs have one, two and more,
    and how many tokens precede the token itself.
    """

    words: Table
    pairs: Table
    triples: Table
    tokens: int
    distinct: int
    pair_kinds: int
    pair_discounts: tuple[float, float, float]
    discounts: tuple[float, float, float]


def fit_ngrams(texts: DataFrame, folder: str | None = None, ranges: int | None = None) -> NgramModel:
    """Count all words, pairs and triples of a one-column frame of texts.

    ``folder`` must be mounted on every machine; it defaults to a new one below
    ``spark.checkpoint.dir``. A null text counts as an empty one, which is a
    single end token. Repeated texts count each time. ``texts`` is read three
    times and must give the same rows each time.
    """
    spark = texts.sparkSession
    ship_package(spark)
    folder = folder or new_work_dir(spark, "ngram-model")
    if "://" in folder:
        raise ValueError(f"workers map the model's files into memory, so its folder must be mounted on them: {folder}")
    os.makedirs(folder, exist_ok=True)
    if ranges is None:
        size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
        ranges = max(8, -(-size // BYTES_PER_RANGE))

    def of_triples(tokens: np.ndarray, before: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _triple(first, _pair(before, tokens)), np.ones((len(tokens), 1))

    def of_pairs(tokens: np.ndarray, before: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = _pair(before, tokens)
        uses = look_up(triples, _triple(first, pairs), 1)[:, 0]
        share = 1 / np.maximum(uses, 1)
        follows = np.stack([share * (uses == 1), share * (uses == 2), share * (uses > 2)], 1)
        # A triple's first two tokens are the pair one place earlier, or two starts.
        ends = tokens == END
        heads = np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1])
        after = np.roll(follows, -1, axis=0)
        after[ends] = 0
        starts = np.column_stack([np.ones(len(heads)), np.zeros(len(heads)), follows[heads]])
        return (np.concatenate([pairs, _pair(before[heads], first[heads])]),
                np.concatenate([np.column_stack([np.ones(len(pairs)), share, after]), starts]))

    def of_words(tokens: np.ndarray, before: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        uses, kinds = look_up(pairs, _pair(before, tokens), 5)[:, :2].T
        share, none, one = 1 / np.maximum(uses, 1), np.zeros(len(tokens)), np.ones(len(tokens))
        return np.concatenate([tokens, before]), np.concatenate([
            np.stack([one, none, none, none, none, share], 1),
            np.stack([none, share * kinds, share * (kinds == 1), share * (kinds == 2), share * (kinds > 2), none], 1)])

    often = lambda column: lambda counts: [*np.bincount(np.minimum(counts[:, column], 5), minlength=6), (counts[:, column] > 0).sum()]
    triples, triples_often = _count(texts, folder, ranges, 1, of_triples, often(0))
    pairs, pairs_often = _count(texts, folder, ranges, 5, of_pairs, often(1))
    words, (tokens, distinct) = _count(texts, folder, ranges, 6, of_words, lambda c: [c[:, 0].sum(), (c[:, 0] > 0).sum()], exact=True)

    def discounts(often: np.ndarray) -> tuple[float, float, float]:
        once, twice, thrice, four = often[1:5].tolist()
        y = once / (once + 2 * twice) if once else 0.5
        rate = lambda k, more, n: min(max(k - (k + 1) * y * more / n, 0.05), k - 0.05) if n else 0.5 * k
        return rate(1, twice, once), rate(2, thrice, twice), rate(3, four, thrice)

    return NgramModel(words, pairs, triples, int(tokens), int(distinct), int(pairs_often[6]), discounts(pairs_often), discounts(triples_often))


def token_chances(model: NgramModel, tokens: np.ndarray, before: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Uses of each token in the counted texts, and its chance after the two tokens ``first`` and ``before``.

    The chances of all counted words and one unknown word add up to one.
    """
    # In a text, most tokens are also the one before another, so both are looked up together; likewise pairs.
    own, context = np.split(look_up(model.words, np.concatenate([tokens, before]), 6, exact=True), 2)
    pairs = _pair(before, tokens)
    own_pairs, context_pairs = np.split(look_up(model.pairs, np.concatenate([pairs, _pair(first, before)]), 5), 2)
    # A word's share of all distinct pairs, less a part that is spread evenly, unknown words included.
    spare = model.pair_discounts[0]
    kinds = max(model.pair_kinds, 1)
    spread = spare * model.distinct / kinds if model.pair_kinds else 1.0
    lower = np.maximum(own[:, 5] - spare, 0) / kinds + spread / (model.distinct + 1)

    def after(context: np.ndarray, uses: np.ndarray, discounts: tuple[float, ...], lower: np.ndarray) -> np.ndarray:
        less, total = np.array([0.0, *discounts]), np.maximum(context[:, 0], 1)
        left = context[:, 1:] @ less[1:] / total
        return np.where(context[:, 0] > 0, np.maximum(uses - less[np.minimum(uses, 3)], 0) / total + left * lower, lower)

    lower = after(context[:, 1:5], own_pairs[:, 1], model.pair_discounts, lower)
    uses = look_up(model.triples, _triple(first, pairs), 1)[:, 0]
    return own[:, 0], after(context_pairs[:, [0, 2, 3, 4]], uses, model.discounts, lower)


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lm``: tokens, known tokens, and the log10 chance under word counts alone and under the model.

    The fields are n_tokens, n_known, base_score and score; the perplexity is
    ``10 ** (-score / n_tokens)``. A null text counts as an empty one. A column
    of ``docs`` named ``lm`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for _, bounds, tokens, before, first in _tokens(texts):
            uses, chance = token_chances(model, tokens, before, first)
            base = np.log10((uses + 1) / (model.tokens + model.distinct + 1))
            heads = bounds[:-1]
            out.append((np.diff(bounds), *(np.add.reduceat(x, heads) for x in ((uses > 0).astype(np.int64), base, np.log10(chance)))))
        fields = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, k) for k in (np.int64, np.int64, float, float)]
        return pa.StructArray.from_arrays([pa.array(x) for x in fields], ["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn("lm", score(text))
