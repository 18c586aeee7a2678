"""Removal of lines that repeat an earlier line, exactly or nearly, across all documents.

A line is the set of its words. Two lines match if the Jaccard similarity of
their sets reaches a threshold. Matches come from a prefix-filtered join: words
are ordered by rarity, and lines that match share one of their few rarest words.
Lengths, the shared word's places and a 128-bit parity of the sets bound the
overlap before any words are compared; none of these can miss a match.

One earlier match is enough to remove a line. So each line first looks around itself
for a few earlier candidates per shared word, and stops there. Only if none of those
matches, it is compared with all others under the words where it stopped. A line of a
family of near copies thus meets few of the others, however large the family is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefm.llm.hash_tables import COUNTERS, count_hashes, filter_of, may_hold, slot_of
from cinefm.llm.stored import stored
from cinefm.llm.words import SPACE_SEPARATED, find_words, hash_spans, mix, text_blocks, word_hashes
from cinefm.session import ship_package

_U = np.uint64
_BREAK = 10
_SLOT_BITS = COUNTERS.bit_length() - 1
#: Earlier candidates that a line is first compared with, for each word it shares with them.
FIRST_TRIES = 3
#: In place of a count of tries: the line has more candidates and is paired with itself already.
_MARKED = 1 << 30


class _Lines:
    """The lines of a block that have enough words: text, number, distinct words and a digest of each.

    Words stand in the order of their hashes, or of ``ranks``, which has a rank for each of their slots.
    """

    def __init__(self, offsets: np.ndarray, data: np.ndarray, min_words: int, ranks: np.ndarray | None = None):
        starts, ends, _ = find_words(data, offsets, SPACE_SEPARATED)
        words = hash_spans(data, starts, ends)
        # A line starts after each break and with each text; texts may be empty and share their start.
        breaks = np.flatnonzero(data == _BREAK)
        begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        line = np.searchsorted(begins, starts, "right") - 1
        # One number to sort by: the line, then the rank in place of the hash's top bits, then the rest of the hash.
        by = words if ranks is None else (ranks[slot_of(words)] << _U(64 - _SLOT_BITS)) | (words & _U((1 << 64 - _SLOT_BITS) - 1))
        line_bits = max(1, int(line[-1]).bit_length()) if len(line) else 1
        order = np.argsort((line.astype(np.uint64) << _U(64 - line_bits)) | (by >> _U(line_bits)))
        words, line = words[order], line[order]
        fresh = np.ones(len(words), bool)
        fresh[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
        words, line = words[fresh], line[fresh]
        heads = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(line) else np.zeros(0, np.int64)
        size = np.diff(np.append(heads, len(line)))
        enough = size >= min_words
        of_line = np.repeat(enough, size)
        self.words, self.size = words[of_line], size[enough]
        self.heads = np.concatenate([[0], np.cumsum(self.size)])[:-1]
        line = line[heads][enough]
        self.text = np.searchsorted(offsets, np.minimum(begins[line], max(len(data) - 1, 0)), "right") - 1
        self.number = np.searchsorted(breaks, begins[line]) - np.searchsorted(breaks, offsets[self.text])
        self.node = (mix(np.add.reduceat(mix(self.words), self.heads) + self.size.astype(np.uint64)) if len(line) else self.words).view(np.int64)


def _need(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Words that matching lines of these sizes have in common at least."""
    return -(-(a + b) * percent // (100 + percent))


def _rarity(docs: DataFrame, text: str) -> Broadcast:
    """The rank of every slot of words, the rarest first."""
    counts = count_hashes(docs.select(text), lambda texts: (w for _, _, w in word_hashes(texts, SPACE_SEPARATED)))
    ranks = np.empty(COUNTERS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
    return docs.sparkSession.sparkContext.broadcast(ranks)


def _prefixes(docs: DataFrame, ranks: Broadcast, percent: int, min_words: int, text: str, key: str, words: np.ndarray | None = None) -> DataFrame:
    """(word, key, line, node, size, place, high, low) for the rarest words of each distinct line that a match must share one of.

    With ``words``, only for words that this filter holds.
    """
    wanted = None if words is None else docs.sparkSession.sparkContext.broadcast(words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, top = np.zeros(0, np.int64), None
        for batch in batches:
            if not len(batch):
                continue
            # Rows whose key is the largest so far: a line that the task has seen already is no new first one there.
            keys = batch.column(0) if top is None else pa.concat_arrays([top, batch.column(0)])
            rank = pc.rank(keys, null_placement="at_start", tiebreaker="dense").to_numpy()
            in_order = (rank == np.maximum.accumulate(rank))[len(keys) - len(batch):]
            top = keys.slice(int(rank.argmax()), 1)
            for row, offsets, data in text_blocks(batch.column(1)):
                lines = _Lines(offsets, data, min_words, ranks.value)
                if not len(lines.node):
                    continue
                fresh = np.zeros(len(lines.node), bool)
                fresh[np.unique(lines.node, return_index=True)[1]] = True
                fresh = fresh & ~np.isin(lines.node, seen) | ~in_order[row + lines.text]
                seen = np.union1d(seen, lines.node)[-1_000_000:]
                place = np.arange(len(lines.words)) - np.repeat(lines.heads, lines.size)
                bit = _U(1) << (lines.words & _U(63))
                high = (lines.words >> _U(6)) & _U(1) == 1
                parity = [np.bitwise_xor.reduceat(np.where(half, bit, _U(0)), lines.heads) for half in (high, ~high)]
                keep = lines.size - -(-lines.size * percent // 100) + 1
                own = np.repeat(np.arange(len(lines.node)), lines.size)
                out = np.flatnonzero((place < keep[own]) & fresh[own])
                if wanted is not None:
                    out = out[may_hold(wanted.value, lines.words[out])]
                own = own[out]
                columns = (lines.number[own].astype(np.int32), lines.node[own], lines.size[own].astype(np.int32), place[out].astype(np.int32),
                           parity[0][own].view(np.int64), parity[1][own].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.words[out].view(np.int64)), batch.column(0).take(pa.array(row + lines.text[own])), *map(pa.array, columns)],
                    ["word", "key", "line", "node", "size", "place", "high", "low"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"word bigint, key {kind}, line int, node bigint, size int, place int, high bigint, low bigint")


def pair_lines(batches: Iterator[pa.RecordBatch], percent: int, tries: int | None, late: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """(early, late, word) for lines that share a prefix word and that no bound rules out. Words stream by, shortest lines first.

    With ``tries``, each word gives a line at most that many earlier candidates; if it has more, the
    line is also paired with itself, and ``word`` tells where. It is 0 in all other pairs. With
    ``late``, only later lines that this filter holds are paired.
    """
    kept = last_one = None
    for batch in batches:
        if not len(batch):
            continue
        # Equal lines stand together, the first of them in front.
        word, node = (batch.column(c).to_numpy() for c in ("word", "node"))
        fresh = np.concatenate([[last_one != (word[0], node[0])], (word[1:] != word[:-1]) | (node[1:] != node[:-1])])
        last_one = word[-1], node[-1]
        batch = batch.filter(pa.array(fresh))
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch]).append_column("tried", pa.array(np.zeros(len(batch), np.int32)))
        old = 0 if kept is None else len(kept)
        table = table if kept is None else pa.concat_tables([kept, table])
        word, line, node, size, place, high, low, tried = (table.column(c).to_numpy() for c in ("word", "line", "node", "size", "place", "high", "low", "tried"))
        tried = tried.copy()
        key = pc.rank(table.column("key"), null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
        position = (key << 32) + line
        # Lines of the same word and a fitting size stand side by side; where they begin and end for each line.
        group = np.cumsum(np.concatenate([[0], word[1:] != word[:-1]])) << 32
        first = np.searchsorted(group + size, group - (-size.astype(np.int64) * percent // 100))
        final = np.searchsorted(group + size, group + size.astype(np.int64) * 100 // percent, "right") - 1
        asked = np.flatnonzero(tried < _MARKED if late is None else may_hold(late, node.view(np.uint64)))
        # Each line looks for earlier ones on either side. Lines of former batches have met each other.
        for way, end, live in ((-1, first, asked[asked >= old]), (1, final, asked)):
            other = live - 1 if way < 0 else np.maximum(live + 1, old)
            while len(live):
                more = ((end[live] - other) * way >= 0) & (tried[live] < _MARKED)
                live, other = live[more], other[more]
                near = position[other] < position[live]
                a, b = live[near], other[near]
                need = _need(size[a], size[b], percent)
                fits = np.minimum(size[a] - place[a], size[b] - place[b]) >= need
                a, b, need = a[fits], b[fits], need[fits]
                differ = np.bitwise_count((high[a] ^ high[b]).view(np.uint64)) + np.bitwise_count((low[a] ^ low[b]).view(np.uint64))
                fits = differ <= size[a] + size[b] - 2 * need
                a, b = a[fits], b[fits]
                if len(a):
                    stop = np.zeros(len(a), bool) if tries is None else tried[a] >= tries
                    tried[a] += 1
                    tried[a[stop]] = _MARKED
                    yield pa.RecordBatch.from_arrays([pa.array(node[np.where(stop, a, b)]), pa.array(node[a]), pa.array(np.where(stop, word[a], 0))],
                                                     ["early", "late", "word"])
                other = other + way
        last = np.flatnonzero((word == word[-1]) & (size * 100 >= size[-1] * percent))
        kept = table.set_column(table.schema.get_field_index("tried"), "tried", pa.array(tried)).take(pa.array(last)).combine_chunks()


def _candidates(prefixes: DataFrame, percent: int, tries: int | None, late: np.ndarray | None = None) -> DataFrame:
    """The pairs of ``pair_lines`` over all words."""
    wanted = prefixes.sparkSession.sparkContext.broadcast(late)
    rows = prefixes.repartition("word").sortWithinPartitions("word", "size", "node", "key", "line")
    return rows.mapInArrow(lambda batches: pair_lines(batches, percent, tries, wanted.value), "early bigint, late bigint, word bigint").distinct()


def _holding(docs: DataFrame, lines: DataFrame, nodes: DataFrame, text: str, key: str) -> DataFrame:
    """The texts of enough documents to find each of the ``nodes`` in one of them."""
    keys = lines.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key")).select(F.xxhash64("key").alias("key"))
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(keys, "key"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([text]).filter(pa.array(may_hold(wanted.value, batch.column(0).to_numpy().view(np.uint64)), pa.bool_()))

    return docs.select(F.xxhash64(key).alias("_of"), text).mapInArrow(pick, docs.select(text).schema)


def _matches(docs: DataFrame, pairs: DataFrame, percent: int, min_words: int, text: str) -> DataFrame:
    """The pairs whose words really reach the threshold."""
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(pairs.select(F.explode(F.array("early", "late")).alias("node")), "node"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_blocks(batch.column(0)):
                lines = _Lines(offsets, data, min_words)
                at = np.flatnonzero(may_hold(wanted.value, lines.node.view(np.uint64)))
                at = at[np.unique(lines.node[at], return_index=True)[1]]
                words = [lines.words[lines.heads[i]:lines.heads[i] + lines.size[i]].tobytes() for i in at]
                yield pa.RecordBatch.from_arrays([pa.array(lines.node[at]), pa.array(words, pa.binary())], ["node", "words"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(set(a.tolist()).intersection(b.tolist()))
                good.append(both * 100 >= (len(a) + len(b) - both) * percent)
            yield batch.select(["early", "late"]).filter(pa.array(good, pa.bool_()))

    words = docs.select(text).mapInArrow(collect, "node bigint, words binary").dropDuplicates(["node"])
    return (pairs.join(words.toDF("early", "words_a"), "early").join(words.toDF("late", "words_b"), "late")
            .select("early", "late", "words_a", "words_b").mapInArrow(verify, "early bigint, late bigint"))


def repeated_lines(docs: DataFrame, percent: int = 80, min_words: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, lines): the numbers, from 0, of each document's lines that match an earlier line. Documents without any are left out.

    Earlier means a smaller key, then a smaller line number; a null key comes
    first. A line goes if any earlier line matches, whether that one stays or
    not. Lines of fewer than ``min_words`` distinct words always stay. Letters
    A-Z match a-z. Rows that share a key count as one document.
    """
    ship_package(docs.sparkSession)

    def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                lines = _Lines(offsets, data, min_words)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + lines.text)), pa.array(lines.number.astype(np.int32)),
                                                  pa.array(lines.node)], ["key", "line", "node"])

    kind = docs.schema[key].dataType.simpleString()
    lines = stored(docs.select(key, text).mapInArrow(list_lines, f"key {kind}, line int, node bigint"), "lines")
    firsts = lines.groupBy("node").agg(F.min(F.struct("key", "line")).alias("first"))
    ranks = _rarity(docs, text)
    pairs = stored(_candidates(_prefixes(docs, ranks, percent, min_words, text, key), percent, FIRST_TRIES), "line-pairs")
    later = stored(_matches(docs, pairs.where("early != late"), percent, min_words, text).select(F.col("late").alias("node")).distinct(), "line-matches")
    # Lines with more candidates than were tried, of which none matched.
    undecided = stored(pairs.where("early = late").select(F.col("late").alias("node"), "word").join(later, "node", "left_anti"), "undecided-lines")
    if not undecided.isEmpty():
        prefixes = _prefixes(docs, ranks, percent, min_words, text, key, filter_of(undecided, "word"))
        rest = stored(_candidates(prefixes, percent, None, filter_of(undecided, "node")), "line-pairs")
        few = _holding(docs, lines, rest.select(F.explode(F.array("early", "late")).alias("node")), text, key)
        later = later.unionByName(_matches(few, rest, percent, min_words, text).select(F.col("late").alias("node"))).distinct()
    keep = firsts.join(later.withColumn("later", F.lit(True)), "node", "left")
    return (lines.join(keep, "node").where(F.col("later").isNotNull() | ~F.struct("key", "line").eqNullSafe(F.col("first")))
            .groupBy(F.col("key").alias(key)).agg(F.sort_array(F.collect_set("line")).alias("lines")))


def drop_lines(docs: DataFrame, found: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that ``found`` (key, lines) names; texts that only had such lines become empty."""
    gone = found.select(F.col(key).alias("_key"), F.col("lines").alias("_gone"))
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_gone", i))
    return (docs.join(gone, F.col(key).eqNullSafe(F.col("_key")), "left")
            .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))).drop("_key", "_gone"))
