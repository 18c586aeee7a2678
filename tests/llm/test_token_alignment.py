"""Groups and links of two tokenizers against a token-by-token version, with texts cut into fragments of several lengths."""

from __future__ import annotations

import functools
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinefm.llm import jobs, token_alignment
from cinefm.llm.stored import stored

# Made-up text: blanks of all kinds, letters of several bytes, and strings that look like special tokens.
SCRAPS = ["foo", "bar,", "  ", "\n", "\t", "über", "漢字仮名", "<|endoftext|>", "a b", "🙂", "don't", " x", "...", "<0x41>", "<s>", "12345", "\x00"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def spell():
    """Function from a text to the (id, first byte, last byte) of both tokenizers' tokens, straight from their libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    byte_level, pieces = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    byte_level.encode_special_tokens = True
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in prints)}

    def spans(tokens):
        ends = np.cumsum([len(b) for _, b in tokens])
        return [(i, int(end) - len(b), int(end)) for (i, b), end in zip(tokens, ends, strict=True)]

    def both(text):
        a = [(i, bytes(letters[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text)]
        whole = (" " + text).encode()
        return (spans(a), spans(b)) if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], [])

    return both


def expected(rows, spell):
    found, texts = [], Counter()
    for key, text in rows:
        a, b = spell(text) if text else ([], [])
        ends = sorted({t[2] for t in a} & {t[2] for t in b})
        groups = [",".join(str(i) for i, _, e in a if x < e <= y) + "|" + ",".join(str(i) for i, _, e in b if x < e <= y)
                  for x, y in zip([0, *ends], ends, strict=False)]
        links = [(i, j) for i, s, e in a for j, t, u in b if s < u and t < e]
        texts.update(set(links))
        found.append((key, len(a), len(b), groups, links))
    most = defaultdict(int)
    for (i, _), n in texts.items():
        most[i] = max(most[i], n)
    return Counter((key, n_a, n_b, len(groups), len(links), sum(texts[x] == most[x[0]] for x in links), sum(texts[x] for x in links), ";".join(groups))
                   for key, n_a, n_b, groups, links in found)


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(1)
    rows = [(i, "".join(draw.choice(SCRAPS) + draw.choice([" ", "", "\n"]) for _ in range(draw.randint(0, 40)))) for i in range(60)]
    return [*rows, (None, None), (5, ""), (5, " "), (7, "a▁b"), (None, "x" * 300), (8, "same words"), (8, "same words")]


@pytest.mark.parametrize(("chunk", "known"), [(5, 1 << 20), (17, 40), (1 << 16, 40)])
def test_alignment_of_odd_texts(spark, spell, made_up, chunk, known):
    docs = spark.createDataFrame([(*row, "x") for row in made_up], "doc_id bigint, text string, groups string")
    aligned = stored(token_alignment.align_texts(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), chunk=chunk), "aligned")
    got = token_alignment.rate_links(aligned, 32_000, known).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert Counter(map(tuple, got.collect())) == expected(made_up, spell)


def test_fragments_join_in_any_order():
    draw = random.Random(2)
    sizes = np.array([0, 1, 2, 3, 5])
    aligner = token_alignment.Aligner(sizes, sizes)
    join = functools.partial(token_alignment.join_fragments, aligner)
    for _ in range(200):
        a = np.array([draw.randint(1, 4) for _ in range(draw.randint(1, 30))])
        b = np.ones(sizes[a].sum(), int) if draw.random() < 0.3 else a[::-1].copy()
        n = draw.randint(1, 6)
        cuts = [[0, *sorted(draw.randint(0, len(x)) for _ in range(n - 1)), len(x)] for x in (a, b)]
        parts = [token_alignment.fragment_of(aligner, int(sizes[a[:i]].sum()), a[i:j], int(sizes[b[:k]].sum()), b[k:m])
                 for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:], strict=False)]
        whole = token_alignment.whole_text(aligner, token_alignment.fragment_of(aligner, 0, a, 0, b))
        while len(parts) > 1:
            i = draw.randrange(len(parts) - 1)
            parts[i:i + 2] = [join(parts[i], parts[i + 1])]
        got = token_alignment.whole_text(aligner, parts[0])
        assert got.groups == whole.groups and got.n_groups == whole.n_groups
        assert list(got.pairs) == list(whole.pairs) and list(got.uses) == list(whole.uses)


def test_whole_table(spark, spell, sf001, scratch):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where(F.length("text") < 1500).collect()]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    got = jobs.document_token_alignment(spark, scratch)
    digest = Counter()
    for row, n in expected(rows, spell).items():
        digest[(*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "")] += n
    assert Counter(map(tuple, got.collect())) == digest


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    aligned = stored(token_alignment.align_texts(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")), "aligned")
    assert token_alignment.rate_links(aligned, 32_000).count() == 0
