"""Sampled subword segmentations over a SentencePiece vocabulary, reproducible by row, and their exact decoding.

Every way to cut a text into pieces is a path through its lattice. A forward
pass sums the weights of all paths up to each byte; a backward pass draws one
path from the end, piece by piece. Draws depend on the seed, the row's key and
the place in the text alone, so any partitioning gives the same pieces.

No piece spans the border before a space that follows another letter, or a line
break. Texts are cut there first. Each distinct unit of a block has one lattice,
and all lattices of a block are filtered and sampled together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefm.llm.words import mix, running_hash, span_hashes, text_blocks
from cinefm.session import ship_package

_U = np.uint64
#: Bytes of text that are sampled together.
BLOCK_BYTES = 1 << 18
_SPACE, _BREAK = 32, 10
_OPEN: dict = {}


class Pieces:
    """The vocabulary as byte strings, with a weight for each piece.

    A piece's weight is its log probability in a unigram model. Vocabularies
    made by merging have ranks instead; there it falls with the logarithm of the rank.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        n = len(model)
        scores = np.array([model.get_score(i) for i in range(n)])
        ordinary = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)) for i in range(n)])
        ranked = bool(ordinary.any()) and np.array_equal(scores[ordinary], np.round(scores[ordinary]))
        self.weight = -np.log(2 - np.minimum(scores, 0)) if ranked else scores
        self.bytes = [b""] * n
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(n):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[1:-1], 16)
                self.bytes[i], self.byte_ids[value] = bytes([value]), i
            elif ordinary[i]:
                self.bytes[i] = model.id_to_piece(i).replace("▁", " ").encode()
        self.byte_weight = float(self.weight[ordinary].min()) - 1
        self.size = np.array([len(b) for b in self.bytes], np.int64)
        self.begin = np.concatenate([[0], np.cumsum(self.size)])[:-1]
        self.letters = np.frombuffer(b"".join(self.bytes), np.uint8)
        ids = np.flatnonzero(ordinary & (self.size > 0))
        hashes = span_hashes(running_hash(self.letters, fold_case=False), self.begin[ids], self.begin[ids] + self.size[ids])
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order].astype(np.int32)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> _U(44)] = True
        self.longest = int(self.size[ids].max())

    @classmethod
    def of(cls, path: str) -> Pieces:
        """The one of this Python worker."""
        if path not in _OPEN:
            _OPEN[path] = cls(path)
        return _OPEN[path]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        maybe = np.flatnonzero(self.maybe[hashes >> _U(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        found[maybe] = np.where(self.hashes[at] == hashes[maybe], self.ids[at], -1)
        return found


def _lattice(pieces: Pieces, data: np.ndarray, total: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Edges of all units' lattices, sorted by the node they end in: (node, bytes, piece), and each unit's last node.

    Node numbers run over the bytes of all units; a unit's node 0 stands before its first byte.
    """
    size = ends - starts
    first = np.concatenate([[0], np.cumsum(size + 1)])[:-1]
    place = np.arange(int((size + 1).sum())) - np.repeat(first, size + 1)  # bytes before the node
    byte = np.repeat(starts, size + 1) + place  # where the next byte is
    nodes, lengths, ids = [], [], []
    known = np.zeros(len(data) + 1, bool)  # bytes of letters that are pieces
    far = np.flatnonzero(place)
    for n in range(1, min(pieces.longest, int(size.max(initial=0))) + 1):
        far = node = far[place[far] >= n]
        found = pieces.find(span_hashes(total, byte[node] - n, byte[node]))
        hit = found >= 0
        node, found = node[hit], found[hit]
        nodes.append(node)
        lengths.append(np.full(len(node), n))
        ids.append(found)
        if n <= 4:
            begin = byte[node] - n
            lead = data[begin]
            letter = np.where(lead < 128, 1, np.where(lead < 224, 2, np.where(lead < 240, 3, 4))) == n
            for k in range(n):
                known[begin[letter] + k] = True
    node = np.flatnonzero(place >= 1)
    node = node[~known[byte[node] - 1]]
    nodes.append(node)
    lengths.append(np.ones(len(node), np.int64))
    ids.append(pieces.byte_ids[data[byte[node] - 1]])
    node, length, piece = np.concatenate(nodes), np.concatenate(lengths), np.concatenate(ids)
    order = np.lexsort((node, place[node]))
    return node[order], length[order], piece[order], place, first + size


def _filter_forward(pieces: Pieces, node: np.ndarray, length: np.ndarray, piece: np.ndarray, place: np.ndarray, sharpness: float):
    """Chance of each edge, given that a path passes its end node."""
    is_byte = piece == pieces.byte_ids[pieces.letters[pieces.begin[piece]]]
    weight = sharpness * np.where(is_byte & (pieces.size[piece] == 1), np.minimum(pieces.weight[piece], pieces.byte_weight), pieces.weight[piece])
    sums = np.where(place == 0, 0.0, -np.inf)
    chance = np.zeros(len(node))
    levels = np.searchsorted(place[node], np.arange(1, int(place.max(initial=0)) + 2))
    for a, b in zip(levels[:-1], levels[1:], strict=True):
        if a == b:
            continue
        at = node[a:b]
        value = sums[at - length[a:b]] + weight[a:b]
        heads = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        counts = np.diff(np.append(heads, b - a))
        top = np.maximum.reduceat(value, heads)
        top[np.isneginf(top)] = 0  # inside a letter that is a piece of its own: no path comes here
        share = np.exp(value - np.repeat(top, counts))
        whole = np.add.reduceat(share, heads)
        with np.errstate(divide="ignore"):
            sums[at[heads]] = top + np.log(whole)
        chance[a:b] = share / np.repeat(np.where(whole > 0, whole, 1), counts)
    return chance


def sample_block(pieces: Pieces, offsets: np.ndarray, data: np.ndarray, seeds: np.ndarray, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts of a block, and where each text begins in them."""
    texts = len(offsets) - 1
    offsets = offsets + np.arange(texts + 1)  # each text gets a leading space, as in the vocabulary's own encoder
    spaced = np.full(offsets[-1], _SPACE, np.uint8)
    inside = np.ones(len(spaced), bool)
    inside[offsets[:-1]] = False
    spaced[inside] = data
    border = np.zeros(len(spaced), bool)
    border[1:] = ((spaced[1:] == _SPACE) & (spaced[:-1] != _SPACE)) | (spaced[1:] == _BREAK) | (spaced[:-1] == _BREAK)
    border[offsets[:-1]] = True
    starts = np.flatnonzero(border)
    ends = np.append(starts[1:], len(spaced))
    total = running_hash(spaced, fold_case=False)
    _, example, unit = np.unique(span_hashes(total, starts, ends), return_index=True, return_inverse=True)
    node, length, piece, place, last = _lattice(pieces, spaced, total, starts[example], ends[example])
    chance = _filter_forward(pieces, node, length, piece, place, sharpness)
    order = np.argsort(node, kind="stable")
    node, length, piece, chance = node[order], length[order], piece[order], chance[order]
    heads = np.searchsorted(node, np.arange(len(place) + 1))
    sums = np.cumsum(chance)
    before = np.concatenate([[0.0], sums])[heads[node]]
    upto = node + np.minimum(sums - before, 1.0)  # rises over all edges
    text = np.repeat(np.arange(texts), np.diff(np.searchsorted(starts, offsets)))
    seed = mix(seeds[text] + (starts - offsets[text]).astype(np.uint64) * _U(0x9E3779B97F4A7C15))
    live = np.argsort(unit, kind="stable")  # neighbours look up neighbouring edges
    at = last[unit[live]]
    steps = np.zeros(len(starts), np.int64)
    drawn = []
    while len(live):
        draw = (mix(seed[live] + _U(len(drawn) + 1)) >> _U(11)) * 2.0**-53
        edge = np.minimum(np.searchsorted(upto, at + draw, "right"), heads[at + 1] - 1)
        drawn.append((live, piece[edge]))
        steps[live] += 1
        at = at - length[edge]
        more = place[at] > 0
        live, at = live[more], at[more]
    slots = np.concatenate([[0], np.cumsum(steps)])
    ids = np.empty(slots[-1], np.int32)
    for k, (live, found) in enumerate(drawn):
        ids[slots[live + 1] - 1 - k] = found
    return ids, slots[np.searchsorted(starts, offsets)]


def encode_texts(docs: DataFrame, model: str, seed: int = 0, sharpness: float = 1.0, text: str = "text", key: str = "doc_id",
                 into: str = "pieces") -> DataFrame:
    """``docs`` with ``into``: the ids of one sampled segmentation of each text.

    ``model`` is the path of a SentencePiece file on every machine. Higher
    ``sharpness`` favours likely segmentations. Rows with equal keys and texts
    get equal pieces. A null text has null pieces; an empty one has the leading
    space that every text gets. A column of ``docs`` named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        pieces, seeds = Pieces.of(model), mix(keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + _U(seed))
        parts = []
        for row, offsets, data in text_blocks(texts, BLOCK_BYTES):
            ids, bounds = sample_block(pieces, offsets, data, seeds[row:row + len(offsets) - 1], sharpness)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(into, F.when(F.col(text).isNotNull(), encode(text, F.xxhash64(key))))


def decode_pieces(pieces: Column, model: str) -> Column:
    """The text behind piece ids: exactly the one that was encoded. Null ids give null; bytes that are no text become U+FFFD."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        vocabulary, texts = Pieces.of(model), []
        for ids in column:
            if not ids.is_valid:
                texts.append(None)
                continue
            ids = ids.values.to_numpy(zero_copy_only=False)
            size = vocabulary.size[ids]
            ends = np.cumsum(size)
            place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(vocabulary.begin[ids] - ends + size, size)
            texts.append(vocabulary.letters[place].tobytes()[1:].decode(errors="replace"))
        return pa.array(texts, pa.string())

    return decode(pieces)
