"""Which tokens of two tokenizers cover the same text, and which id pairs do so most often in a corpus.

A byte-level BPE vocabulary (A) and a SentencePiece vocabulary (B) cut the same
bytes in different places. Wherever a token of each ends at the same byte, a
group closes; tokens of one group that share a byte are linked.

Texts up to a chunk's length are aligned where they are. Longer ones are cut
into byte ranges that any task can handle. Such a range yields a fragment: an
open head before its first common end, closed groups, and an open tail behind
its last one. Two neighbouring fragments make one fragment again, and it does
not matter which neighbours are joined first, so a tree of joins composes a text
of any length.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefm.llm.stored import stored
from cinefm.llm.token_counts import PreTokens
from cinefm.session import ship_package

#: Characters of a text that one task aligns; a longer text is cut.
CHUNK = 1 << 16
#: Characters of short texts that are aligned together.
BLOCK = 1 << 18
#: Neighbouring fragments that one step of the tree joins.
FAN = 8
#: Units whose ids a worker keeps per tokenizer.
KEPT_UNITS = 250_000
#: Id pairs whose counts every task holds (17 bytes each); all others are joined.
KNOWN_PAIRS = 1 << 20

_OPEN: dict = {}


# ---------------------------------------------------------------- the two tokenizers

class Encoder:
    """Token ids of texts, from the ids of their units, each of which is encoded once per worker.

    A unit is a stretch that no token reaches beyond. ``border`` finds the places
    before a blank where a unit always begins, whatever stands around it.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]],
                 token_bytes: list[bytes], border: str):
        self.split, self.encode, self.token_bytes = split, encode, token_bytes
        self.border = re.compile(border)
        self.size = np.array([len(b) for b in token_bytes], np.int64)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.begin, self.faithful = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool)

    def _learn(self, units: list[str]) -> None:
        encoded = self.encode(units)
        same = [b"".join([self.token_bytes[i] for i in ids]) == unit.encode() for unit, ids in zip(units, encoded, strict=True)]
        self.number.update(zip(units, range(len(self.number), len(self.number) + len(units)), strict=True))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum([len(ids) for ids in encoded])])
        self.ids = np.concatenate([self.ids, np.array([i for ids in encoded for i in ids], np.int32)])
        self.faithful = np.concatenate([self.faithful, same])

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, where each text begins in them, and whether its tokens spell it exactly."""
        if len(self.number) > KEPT_UNITS:
            self.forget()
        split = [self.split(text) for text in texts]
        units = [unit for part in split for unit in part]
        new = [unit for unit in dict.fromkeys(units) if unit not in self.number]
        if new:
            self._learn(new)
        at = np.fromiter(map(self.number.__getitem__, units), np.int64, len(units))
        bounds = np.concatenate([[0], np.cumsum([len(part) for part in split], dtype=np.int64)])
        wrong = np.concatenate([[0], np.cumsum(~self.faithful[at])])
        count = self.begin[at + 1] - self.begin[at]
        begin = np.concatenate([[0], np.cumsum(count)])
        return self.ids[_ranges(self.begin[at], count)], begin[bounds], wrong[bounds[1:]] == wrong[bounds[:-1]]


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


def byte_level_encoder(path: str) -> Encoder:
    """Encoder for a byte-level BPE file. Strings of special tokens are ordinary text."""
    pre = PreTokens(path)
    pre.special = None
    letters, model = _byte_letters(), pre.tokenizer.model
    byte_of = {letter: b for b, letter in letters.items()}
    vocabulary = pre.tokenizer.get_vocab(with_added_tokens=True)
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        token_bytes[i] = bytes([byte_of[c] for c in token]) if all(c in byte_of for c in token) else token.encode()

    def encode(units: list[str]) -> list[list[int]]:
        return [[t.id for t in model.tokenize(unit.encode().decode("latin-1").translate(letters))] for unit in units]

    # A blank never shares a pre-token with a character before it that is none.
    return Encoder(pre.split, encode, token_bytes, r"(?<=\S)(?=[ \t\n\r])")


def piece_encoder(path: str) -> Encoder:
    """Encoder for a SentencePiece file whose pieces hold spaces only in front, which all texts begin with."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(len(model))]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError(f"{path} has pieces that reach across a space")
    token_bytes = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    space = model.piece_to_id("▁")

    def encode(units: list[str]) -> list[list[int]]:
        # The library puts a space before every text but an empty one.
        return [ids or [space] for ids in model.encode([unit[1:] for unit in units], num_threads=1)]

    return Encoder(re.compile(" +[^ ]*").findall, encode, token_bytes, "(?<=[^ ])(?= )")


def vocabulary_size(pieces: str) -> int:
    """Number of ids of a SentencePiece file."""
    from sentencepiece import SentencePieceProcessor
    return len(SentencePieceProcessor(model_file=pieces))


def encoders(byte_level: str, pieces: str) -> tuple[Encoder, Encoder]:
    """The ones of this Python worker."""
    if (byte_level, pieces) not in _OPEN:
        _OPEN[byte_level, pieces] = byte_level_encoder(byte_level), piece_encoder(pieces)
    return _OPEN[byte_level, pieces]


# ---------------------------------------------------------------- groups and links

def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``begin[i]``, ``begin[i] + 1``, ... (``count[i]`` of them) for all i, in one array."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + count, count)


def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal numbers from 0 to below ``n``, each with a comma behind it, and where each begins."""
    words = [f"{i}," for i in range(n)]
    return np.frombuffer("".join(words).encode(), np.uint8), np.concatenate([[0], np.cumsum([len(w) for w in words])])


class Closed(NamedTuple):
    """Finished groups of one or more texts: per text the groups as bytes, their number, and its distinct linked pairs."""

    groups: list[bytes]
    n_groups: np.ndarray
    bounds: np.ndarray
    pairs: np.ndarray
    uses: np.ndarray


class Aligner:
    """Groups and links for one pair of vocabularies, by token sizes alone."""

    def __init__(self, size_a: np.ndarray, size_b: np.ndarray):
        self.size_a, self.size_b = size_a, size_b
        self.digits, self.digit_begin = _decimals(max(len(size_a), len(size_b)))

    def close(self, a: np.ndarray, b: np.ndarray, begin_a: np.ndarray, begin_b: np.ndarray) -> Closed:
        """Groups of texts whose tokens of both kinds cover the same bytes; text i has ``a[begin_a[i]:begin_a[i + 1]]``."""
        texts = len(begin_a) - 1
        if not len(a):
            none = np.zeros(0, np.int64)
            return Closed([b""] * texts, np.zeros(texts, np.int64), np.zeros(texts + 1, np.int64), none, none)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        last_a = end_b[np.searchsorted(end_b, end_a)] == end_a
        last_b = end_a[np.searchsorted(end_a, end_b)] == end_b
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        n_groups = int(last_a.sum())
        # In the written form, a group's A ids stand before its B ids.
        place_a = np.arange(len(a)) + np.searchsorted(group_b, np.arange(n_groups))[group_a]
        place_b = np.arange(len(b)) + np.searchsorted(group_a, np.arange(n_groups), "right")[group_b]
        token = np.empty(len(a) + len(b), np.int64)
        token[place_a], token[place_b] = a, b
        length = self.digit_begin[token + 1] - self.digit_begin[token]
        written = self.digits[_ranges(self.digit_begin[token], length)]
        ends = np.cumsum(length)
        written[ends[place_a[last_a]] - 1] = ord("|")
        written[ends[place_b[last_b]] - 1] = ord(";")
        cuts = np.concatenate([[0], ends])[begin_a + begin_b]
        groups = [written[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        closed = np.concatenate([[0], np.cumsum(last_a)])[begin_a]

        first = np.searchsorted(end_b, end_a - self.size_a[a], "right")
        links = np.searchsorted(end_b - self.size_b[b], end_a, "left") - first
        text = np.repeat(np.arange(texts), np.diff(begin_a))
        span = len(self.size_a) * len(self.size_b)
        key = np.repeat(text * span + a.astype(np.int64) * len(self.size_b), links) + b[_ranges(first, links)]
        key, uses = np.unique(key, return_counts=True)
        return Closed(groups, np.diff(closed), np.searchsorted(key, np.arange(texts + 1) * span), key % span, uses)


class Fragment(NamedTuple):
    """A stretch of one text that may begin and end inside a group.

    ``head_a`` and ``head_b`` begin at the bytes ``start_a`` and ``start_b`` and
    end together. Without a common end, all tokens are in the head and ``groups``
    is None. A fragment that is not ``faithful`` spells another text.
    """

    start_a: int
    start_b: int
    head_a: np.ndarray
    head_b: np.ndarray
    groups: bytes | None
    n_groups: int
    pairs: np.ndarray
    uses: np.ndarray
    tail_a: np.ndarray
    tail_b: np.ndarray
    faithful: bool


FRAGMENT = ("start_a bigint, start_b bigint, head_a array<int>, head_b array<int>, groups binary, n_groups bigint, "
            "pairs array<bigint>, uses array<bigint>, tail_a array<int>, tail_b array<int>, faithful boolean")


def _add_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    uses = np.zeros(len(pairs), np.int64)
    np.add.at(uses, at, np.concatenate([u for _, u in parts]))
    return pairs, uses


def fragment_of(aligner: Aligner, start_a: int, a: np.ndarray, start_b: int, b: np.ndarray, faithful: bool = True) -> Fragment:
    """The fragment of tokens that begin at these bytes of the text."""
    ends_a, ends_b = start_a + np.cumsum(aligner.size_a[a]), start_b + np.cumsum(aligner.size_b[b])
    common, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    none = np.zeros(0, np.int64)
    if not len(common) or not faithful:
        return Fragment(start_a, start_b, a, b, None, 0, none, none, a[:0], b[:0], faithful)
    (first_a, last_a), (first_b, last_b) = at_a[[0, -1]] + 1, at_b[[0, -1]] + 1
    body = aligner.close(a[first_a:last_a], b[first_b:last_b], np.array([0, last_a - first_a]), np.array([0, last_b - first_b]))
    return Fragment(start_a, start_b, a[:first_a], b[:first_b], body.groups[0], int(body.n_groups[0]), body.pairs, body.uses,
                    a[last_a:], b[last_b:], True)


def join_fragments(aligner: Aligner, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ones. Joining is associative."""
    both = left.faithful and right.faithful
    if left.groups is None or not both:
        seam = fragment_of(aligner, left.start_a, np.concatenate([left.head_a, right.head_a]), left.start_b,
                           np.concatenate([left.head_b, right.head_b]), both)
        if right.groups is None or not both:
            return seam
        parts = [seam, right]
    else:
        # The tail begins at a common end, so the seam's own head is a whole group.
        seam = fragment_of(aligner, 0, np.concatenate([left.tail_a, right.head_a]), 0, np.concatenate([left.tail_b, right.head_b]))
        if seam.groups is None:
            return left._replace(tail_a=seam.head_a, tail_b=seam.head_b)
        parts = [left, whole_text(aligner, seam)] + ([] if right.groups is None else [right])
    pairs, uses = _add_counts([(p.pairs, p.uses) for p in parts])
    return parts[0]._replace(groups=b"".join(p.groups for p in parts), n_groups=sum(p.n_groups for p in parts), pairs=pairs, uses=uses,
                             tail_a=parts[-1].tail_a, tail_b=parts[-1].tail_b)


def whole_text(aligner: Aligner, found: Fragment) -> Fragment:
    """``found`` with its head as a finished group: its tokens of both kinds begin at the same byte."""
    head = aligner.close(found.head_a, found.head_b, np.array([0, len(found.head_a)]), np.array([0, len(found.head_b)]))
    pairs, uses = _add_counts([(head.pairs, head.uses), (found.pairs, found.uses)])
    return found._replace(head_a=found.head_a[:0], head_b=found.head_b[:0], groups=head.groups[0] + (found.groups or b""),
                          n_groups=int(head.n_groups[0]) + found.n_groups, pairs=pairs, uses=uses)


# ---------------------------------------------------------------- whole tables

ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, uses array<bigint>"


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([*parts, np.zeros(0, np.int64)]), kind))


def _aligned_batch(ids: pa.Array, texts: list[str], byte_level: str, pieces: str) -> pa.RecordBatch:
    enc_a, enc_b = encoders(byte_level, pieces)
    aligner = _aligner(byte_level, pieces)
    spaced = [" " + text if text else "" for text in texts]
    a, begin_a, same_a = enc_a.tokens(spaced)
    b, begin_b, same_b = enc_b.tokens(spaced)
    n_a, n_b = (np.where(same_a & same_b, np.diff(begin), 0) for begin in (begin_a, begin_b))
    a, b = a[_ranges(begin_a[:-1], n_a)], b[_ranges(begin_b[:-1], n_b)]
    found = aligner.close(a, b, np.concatenate([[0], np.cumsum(n_a)]), np.concatenate([[0], np.cumsum(n_b)]))
    bounds = pa.array(found.bounds, pa.int32())
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n_a), pa.array(n_b), pa.array(found.n_groups), pa.array([g[:-1].decode() for g in found.groups], pa.string()),
         pa.ListArray.from_arrays(bounds, pa.array(found.pairs)), pa.ListArray.from_arrays(bounds, pa.array(found.uses))],
        ["_row", "n_a", "n_b", "n_groups", "groups", "pairs", "uses"])


def _aligner(byte_level: str, pieces: str) -> Aligner:
    key = ("aligner", byte_level, pieces)
    if key not in _OPEN:
        enc_a, enc_b = encoders(byte_level, pieces)
        _OPEN[key] = Aligner(enc_a.size, enc_b.size)
    return _OPEN[key]


def _align_short(rows: DataFrame, kind: str, byte_level: str, pieces: str) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts, size = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK or i + 1 == len(batch):
                    yield _aligned_batch(batch.column(0)[at:i + 1], texts, byte_level, pieces)
                    at, texts, size = i + 1, [], 0

    return rows.mapInArrow(align, f"_row {kind}, {ALIGNED}")


def _align_long(rows: DataFrame, kind: str, byte_level: str, pieces: str, chunk: int) -> DataFrame:
    """Texts longer than a chunk, by fragments that are joined in a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = [e.border for e in encoders(byte_level, pieces)]
        for batch in batches:
            for row, value in enumerate(batch.column(1)):
                text = " " + value.as_py()
                cuts = [[0, *_cuts(text, border, chunk), len(text)] for border in borders]
                n = len(cuts[0]) - 1
                parts = [[text[i:j] for i, j in zip(c[:-1], c[1:], strict=True)] for c in cuts]
                starts = [np.concatenate([[0], np.cumsum([len(p.encode()) for p in part])])[:-1] for part in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([batch.column(0)[row:row + 1]] * n), pa.array(np.arange(n)), *map(pa.array, starts),
                     *[pa.array(part, pa.string()) for part in parts]], ["_row", "part", "start_a", "start_b", "text_a", "text_b"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc_a, enc_b = encoders(byte_level, pieces)
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1).to_pylist()[0]
                (a, _, same_a), (b, _, same_b) = enc_a.tokens([one["text_a"]]), enc_b.tokens([one["text_b"]])
                made = fragment_of(aligner, one["start_a"], a, one["start_b"], b, bool(same_a[0] and same_b[0]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + 1], batch.column(1)[i:i + 1], pa.array([len(a)]), pa.array([len(b)]), *_as_arrow(made)],
                    ["_row", "part", "n_a", "n_b", *Fragment._fields])

    def join(parts: pa.Table) -> pa.Table:
        aligner, parts = _aligner(byte_level, pieces), parts.sort_by("part").combine_chunks()
        made = functools.reduce(functools.partial(join_fragments, aligner), [_fragment_at(parts, i) for i in range(len(parts))])
        sums = [pa.array([pc.sum(parts[name]).as_py()]) for name in ("n_a", "n_b")]
        return pa.table([parts["_row"].slice(0, 1), pa.array([parts["part"][0].as_py() // FAN]), *sums, *_as_arrow(made)],
                        ["_row", "part", "n_a", "n_b", *Fragment._fields])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                made = _fragment_at(one, 0)
                n = [one.column(name)[0].as_py() if made.faithful else 0 for name in ("n_a", "n_b")]
                if made.faithful:
                    made = whole_text(aligner, made)
                yield pa.RecordBatch.from_arrays(
                    [one.column(0), *[pa.array([x]) for x in n], pa.array([made.n_groups]),
                     pa.array([(made.groups or b"")[:-1].decode()], pa.string()), _lists([made.pairs], pa.int64()), _lists([made.uses], pa.int64())],
                    ["_row", "n_a", "n_b", "n_groups", "groups", "pairs", "uses"])

    chunks = stored(rows.mapInArrow(cut, f"_row {kind}, part bigint, start_a bigint, start_b bigint, text_a string, text_b string"), "chunks")
    parts = (chunks.agg(F.max("part")).first()[0] or 0) + 1
    schema = f"_row {kind}, part bigint, n_a bigint, n_b bigint, {FRAGMENT}"
    # Neighbours start in different tasks, so one very long text is work for many of them.
    made = chunks.repartition("_row", "part").mapInArrow(align, schema)
    while parts > 1:
        made = made.groupBy("_row", F.floor(F.col("part") / FAN).alias("_next")).applyInArrow(join, schema)
        parts = -(-parts // FAN)
    return made.mapInArrow(finish, f"_row {kind}, {ALIGNED}")


def _cuts(text: str, border: re.Pattern, chunk: int) -> list[int]:
    """Where the second, third, ... range of ``chunk`` characters begins: at its first border, or with the next range if it has none."""
    found = []
    for at in range(chunk, len(text), chunk):
        match = border.search(text, max(at, found[-1] if found else 0))
        found.append(match.start() if match else len(text))
    return found


def _as_arrow(made: Fragment) -> list[pa.Array]:
    kinds = {"head_a": pa.int32(), "head_b": pa.int32(), "tail_a": pa.int32(), "tail_b": pa.int32(), "pairs": pa.int64(), "uses": pa.int64()}
    return [_lists([value], kinds[name]) if name in kinds else pa.array([value], pa.binary() if name == "groups" else None)
            for name, value in made._asdict().items()]


def _fragment_at(rows: pa.RecordBatch | pa.Table, i: int) -> Fragment:
    values = [rows.column(name)[i] for name in Fragment._fields]
    return Fragment(*[v.values.to_numpy(zero_copy_only=False) if isinstance(v, pa.ListScalar) else v.as_py() for v in values])


def align_texts(docs: DataFrame, byte_level: str, pieces: str, text: str = "text", key: str = "doc_id", chunk: int = CHUNK) -> DataFrame:
    """How two tokenizers cut each text: one row per row of ``docs``, repeated and null keys included.

    ``byte_level`` and ``pieces`` are paths of vocabulary files on every machine.
    Both encode the text with a space before it and without special tokens.
    Returns the key, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (such as
    ``1,2|7;3|8,9``: ids of A, then of B), and the distinct linked id pairs
    (``pairs``: A id times the size of B's vocabulary plus B id) with the links
    each has (``uses``). A text that is null or empty, or that one of the
    tokenizers does not spell exactly, has no tokens.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("id"), F.col(key).alias("key")).alias("_row"), F.col(text).alias("_text"))
    kind = rows.schema["_row"].dataType.simpleString()
    is_long = F.coalesce(F.length("_text") > chunk, F.lit(False))
    short = _align_short(rows.where(~is_long), kind, byte_level, pieces)
    long = _align_long(rows.where(is_long), kind, byte_level, pieces, chunk)
    return short.unionByName(long).select(F.col("_row.key").alias(key), "n_a", "n_b", "n_groups", "groups", "pairs", "uses")


def pair_counts(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """(pair, texts, best): in how many texts each id pair is linked, and whether no pair with its A id is in more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts")), "pair-counts")
    a = F.floor(F.col("pair") / n_pieces).alias("a")
    most = counts.groupBy(a).agg(F.max("texts").alias("most"))
    return counts.select("pair", "texts", a).join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, n_pieces: int, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links whose pair is in as many texts as any with its A id) and ``count_sum``
    (texts that hold the pair, over all links).

    ``aligned`` is the written result of ``align_texts``; ``n_pieces`` is the size
    of B's vocabulary. Tasks hold the counts of the most common pairs, at most
    ``known_pairs``. Links of all other pairs are joined to their counts.
    """
    counts = stored(pair_counts(aligned, n_pieces), "rated-pairs")
    steps = counts.groupBy(F.floor(F.log2("texts")).alias("step")).count().orderBy(F.desc("step")).collect()
    total, lowest = 0, 64
    for step, n in steps:
        if total + n > known_pairs:
            break
        total, lowest = total + n, step
    known = counts.where(F.floor(F.log2("texts")) >= lowest).toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (known["pair"].to_numpy(), known["texts"].to_numpy(), known["best"].to_numpy()))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, texts, best = shared.value
        for batch in batches:
            pairs, uses = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            bounds = np.concatenate([[0], np.cumsum(batch.column(1).value_lengths().to_numpy(), dtype=np.int64)])
            at = np.minimum(np.searchsorted(pair, pairs), max(len(pair) - 1, 0))
            hit = pair[at] == pairs if len(pair) else np.zeros(len(pairs), bool)
            weight = np.zeros(len(pairs), np.int64)
            weight[hit] = uses[hit]
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in
                    ((uses, weight * best[at], weight * texts[at]) if len(pair) else (uses, weight, weight))]
            missing = np.concatenate([[0], np.cumsum(~hit)])[bounds]
            others = [pa.ListArray.from_arrays(pa.array(missing, pa.int32()), pa.array(x[~hit])) for x in (pairs, uses)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(np.diff(s[bounds])) for s in sums], *others],
                                             ["_row", "n_links", "n_best", "count_sum", "pairs", "uses"])

    held = [c for c in aligned.columns if c not in ("pairs", "uses")]
    rows = aligned.select(F.struct(F.monotonically_increasing_id().alias("id"), F.struct(*held).alias("held")).alias("_row"), "pairs", "uses")
    rated = rows.mapInArrow(rate, f"_row {rows.schema['_row'].dataType.simpleString()}, n_links bigint, n_best bigint, count_sum bigint, "
                                  "pairs array<bigint>, uses array<bigint>")
    if total == sum(n for _, n in steps):
        return rated.select("_row.held.*", "n_links", "n_best", "count_sum")
    rated = stored(rated.select("_row.*", "n_links", "n_best", "count_sum", "pairs", "uses"), "rated-links")
    others = (rated.select("id", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("uses").alias("links")))).join(counts, "pair")
              .groupBy("id").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("best"),
                                 F.sum(F.col("links") * F.col("texts")).alias("sum")))
    return rated.join(others, "id", "left").select(
        "held.*", "n_links", (F.col("n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"))
