"""Every text operator against a plain version of itself, on the small tables and on odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinefm.llm import (decontaminate, jaccard_join, line_cleaning, line_dedup, ngram_model, passage_dedup, piece_sampler, quality_ranker,
                        token_counts, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, score string, node string"

# Made up for the tests: null, empty, blank, repeated and very long texts, and columns named like an operator's own.
PROSE = " ".join(f"word{i * i % 97} of{i}" for i in range(60))
ODD = [(1, None, "a", "b"), (2, "", None, None), (3, " \n\t ", "a", "b"), (4, PROSE, "a", "b"), (5, PROSE, "a", "b"), (5, PROSE, "a", "b"),
       (6, "one", "a", "b"), (7, PROSE + " end", "a", "b"), (8, "x" * 300_000, "a", "b"), (9, "▁ <|endoftext|> ½ 你好\x00 \U0001d11e", "a", "b"),
       (None, "no key here, but a text of its own", "a", "b")]


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module", params=["small", "odd", "empty"])
def docs(request, spark, sf001):
    if request.param == "small":
        return spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    return spark.createDataFrame(ODD if request.param == "odd" else [], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_similar_groups(docs):
    rows = docs.collect()
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if (w := words(r.text)) else set() for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root = [root[j] if x == root[i] else x for x in root]
    least = {r: min((rows[i].doc_id for i in range(len(rows)) if root[i] == r and rows[i].doc_id is not None), default=None) for r in root}
    got = jaccard_join.similar_groups(docs, 85, 4).collect()
    assert Counter(map(tuple, got)) == Counter((r.doc_id, len(s), least[c]) for r, s, c in zip(rows, sets, root, strict=True))


def test_lines_around_the_threshold(spark):
    # Made-up lines that each change some words of one line, so that a part of all pairs matches; keys are out of order.
    draw = random.Random(3)
    rows = [((i * 37) % 301, " ".join(f"w{j}" if draw.random() < 0.89 else f"v{draw.randrange(99)}" for j in range(20))) for i in range(300)]
    sets = {k: set(text.split()) for k, text in rows}
    expected = {k for k, a in sets.items() if any(j < k and len(a & b) * 100 >= 80 * len(a | b) for j, b in sets.items())}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert 0 < len(expected) < 299
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == expected


def test_line_whose_first_candidates_fail(spark):
    # Made-up lines that share their rare words. The last but one matches only the first, which is the fifth nearest to it in length.
    rare = [f"s{i}" for i in range(880)]
    fill = lambda name, n: [f"{name}{i}" for i in range(n)]
    lines = [rare + fill("t", 123), *(rare + fill("g", n) for n in (118, 119, 121, 122)), rare + fill("t", 120), (fill("t", 123) + fill("g", 122)) * 50]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id bigint, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {2, 3, 4, 5}


def test_lines_of_a_family_meet_few_others(monkeypatch):
    # Made-up rows of lines that share a word and differ in one other.
    met, need = [], line_dedup._need
    monkeypatch.setattr(line_dedup, "_need", lambda a, b, percent: met.append(len(a)) or need(a, b, percent))
    n, draw = 20_000, np.random.default_rng(11)
    same = lambda value: np.full(n, value)
    columns = {"word": same(5), "key": draw.permutation(n), "line": same(0), "node": np.arange(n), "size": same(20), "place": same(1),
               "high": 1 << draw.integers(0, 60, n), "low": same(0)}
    batches = pa.Table.from_pydict(columns).to_batches(5000)
    late = {x for found in line_dedup.pair_lines(batches, 80, 3) for x in found["late"].to_pylist()}
    assert len(late) == n - 1 and sum(met) < 20 * n


def test_repeated_lines(docs):
    lines = sorted({((r.doc_id is not None, r.doc_id or 0), i, frozenset(w)) for r in docs.collect()
                    for i, line in enumerate((r.text or "").split("\n")) if len(set(w := words(line))) >= 3}, key=lambda x: x[:2])
    expected = {(key, i) for n, (key, i, a) in enumerate(lines)
                if any(len(a & b) * 100 >= 80 * len(a | b) for _, _, b in lines[:n] if 0.8 <= len(a) / len(b) <= 1.25)}
    found = line_dedup.repeated_lines(docs)
    assert {((r.doc_id is not None, r.doc_id or 0), i) for r in found.collect() for i in r.lines} == expected
    left = line_dedup.drop_lines(docs, found)
    assert left.columns == docs.columns and left.count() == docs.count()


def test_repeated_passages(docs):
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    uses = Counter(tuple(w[i:i + 50]) for w in texts.values() for i in range(len(w) - 49))
    expected = {(k, i + j) for k, w in texts.items() for i in range(len(w) - 49) if uses[tuple(w[i:i + 50])] > 1 for j in range(50)}
    got = passage_dedup.repeated_passages(docs.dropDuplicates()).collect()
    assert {(r.doc_id, i) for r in got for i in range(r.start, r.end)} == expected


def test_passages_of_edited_copies(spark):
    # Made-up copies of one text, each with a few words of its own.
    draw = random.Random(5)
    copies = [" ".join(f"w{j}" if draw.random() < 0.98 else f"v{draw.randrange(10**6)}" for j in range(400)) for _ in range(300)]
    test_repeated_passages(spark.createDataFrame(list(enumerate(copies)), "doc_id bigint, text string"))


def test_neighbours_find_what_two_texts_share(spark, monkeypatch):
    # Made-up texts around one shared passage of 120 words; no window needs a hash of its own.
    monkeypatch.setattr(passage_dedup, "filter_of", lambda df, column, make=passage_dedup.filter_of: make(df.where("run is null") if "start" in df.columns else df, column))
    passage = " ".join(f"p{i}" for i in range(120))
    texts = [(i, " ".join(f"{i}w{j}" for j in range(70)) + f" {passage} " + " ".join(f"{i}v{j}" for j in range(70 * i))) for i in range(2)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1)).collect()
    assert {tuple(r) for r in found} == {(0, 70, 190, 1), (1, 70, 190, 0)}


def test_copies_are_not_gathered_in_one_row(spark, monkeypatch):
    # Made-up: many copies of one text.
    kept, store = [], passage_dedup.stored
    monkeypatch.setattr(passage_dedup, "stored", lambda df, name: kept.append(store(df, name)) or kept[-1])
    docs = spark.createDataFrame([(i, PROSE) for i in range(300)], "doc_id bigint, text string")
    assert {(r.start, r.end, r.partner) for r in passage_dedup.repeated_passages(docs).collect()} == {(0, 120, 0), (0, 120, 299)}
    for df in kept:
        arrays = [F.size(f.name) for f in df.schema if f.dataType.typeName() == "array"]
        assert all(df.where(n > 50).isEmpty() for n in arrays)


def test_contamination(docs, spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").unionByName(spark.createDataFrame(
        [(-1, "ONE"), (-2, None), (-3, PROSE), (None, PROSE)], "item_id bigint, text string"))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: word.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    windows = {}
    for item in items.where("item_id is not null").collect():
        w = cut(item.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item.item_id))
    expected = Counter()
    for r in docs.collect():
        w, hit, found = cut(r.text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        expected[r.doc_id, len(w), len(hit), ",".join(sorted(found))] += 1
    got = decontaminate.find_contamination(docs, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in got) == expected


def test_token_counts(docs):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(whole.encode(r.text or "", add_special_tokens=False))) for r in docs.collect())
    for frequent in (10, 200_000):
        got = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), frequent=frequent).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected


def test_sampled_pieces_are_lossless_and_reproducible(docs):
    model = tokenizer("piece_bpe_32k.model")
    encode = lambda d, seed: {(r.doc_id, r.text, tuple(r.pieces) if r.pieces is not None else None) for r in piece_sampler.encode_texts(d, model, seed).collect()}
    once = encode(docs, 0)
    assert encode(docs.repartition(3), 0) == once
    assert docs.count() < 100 or encode(docs, 1) != once
    back = piece_sampler.encode_texts(docs, model).select("text", piece_sampler.decode_pieces(F.col("pieces"), model).alias("back"))
    assert back.where(~F.col("text").eqNullSafe(F.col("back"))).count() == 0


def test_cleaning_figures(docs):
    out = line_cleaning.clean_lines(docs).collect()
    assert len(out) == docs.count()
    for r in out:
        w = WORD.findall(r.text or "")
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        uses = Counter(windows)
        hit = {i + j for i, x in enumerate(windows) if uses[x] > 1 for j in range(8)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(hit))
        assert r.base_failed == (len(w) < 20 or 100 * len(hit) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_language_model(docs, spark):
    texts = docs.select("text")
    model = ngram_model.fit_ngrams(texts)
    uses = Counter(t for r in texts.collect() for t in [*words(r.text), None])
    assert (model.tokens, model.distinct) == (sum(uses.values()), len(uses))
    for r in ngram_model.score_texts(docs, model).collect():
        w = [*words(r.text), None]
        base = sum(math.log10((uses[t] + 1) / (model.tokens + model.distinct + 1)) for t in w)
        assert (r.lm.n_tokens, r.lm.n_known) == (len(w), len(w)) and math.isclose(r.lm.base_score, base, rel_tol=1e-9) and r.lm.score < 0


def test_a_language_model_takes_few_bytes_a_token(spark, sf01, tmp_path):
    model = ngram_model.fit_ngrams(spark.read.parquet(f"{sf01}/documents.parquet").select("text"), str(tmp_path))
    assert sum(f.stat().st_size for f in tmp_path.iterdir()) < 18 * model.tokens


def test_a_model_is_mapped_and_not_loaded(tmp_path, spark, sf01):
    model = ngram_model.fit_ngrams(spark.read.parquet(f"{sf01}/documents.parquet").select("text"), str(tmp_path))
    files = sum(os.path.getsize(path) for path in model.triples)
    own = lambda: 1024 * int(re.search(r"Pss_Anon:\s+(\d+)", open("/proc/self/smaps_rollup").read())[1])
    before = own()
    opened = ngram_model._open(model.triples, 1, False)
    assert len(opened) == len(model.triples) and own() - before < files / 2


def test_chances_after_a_word_add_up_to_one(spark):
    model = ngram_model.fit_ngrams(spark.createDataFrame([("a b a c a b",), ("b c",), ("a b",)], "text string"))
    from cinefm.llm.words import SPACE_SEPARATED, word_hashes
    _, _, own = next(word_hashes(pa.array(["a b c unknown"]), SPACE_SEPARATED))
    tokens = np.append(own, ngram_model.END)
    for before in (*own, ngram_model.START):
        for first in (*own, ngram_model.START):
            _, chance = ngram_model.token_chances(model, tokens, np.full(len(tokens), before), np.full(len(tokens), first))
            assert math.isclose(chance.sum(), 1, rel_tol=1e-9)


def test_the_word_before_the_last_counts(spark):
    texts = spark.createDataFrame([("a x b",), ("c x d",)] * 5 + [("a x d",)], "text string")
    model = ngram_model.fit_ngrams(texts.limit(10))
    score = {r.text: r.lm.score for r in ngram_model.score_texts(texts, model).collect()}
    assert score["a x b"] > score["a x d"] + 0.3


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    out = quality_ranker.held_out(F.col("doc_id"))
    scored = quality_ranker.score_quality(docs, quality_ranker.fit_ranker(docs, labels.where(~out))).join(labels, "doc_id").where(out)
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95


def test_as_many_texts_are_bad_as_labelled(spark):
    # Made-up texts whose share of digits tells good from bad only in part.
    draw = random.Random(7)
    rows = [(i, int(i % 7 > 0), " ".join("7" * 5 if draw.random() < (0.4 if i % 7 else 0.5) else "words" for _ in range(90))) for i in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, quality int, text string")
    ranker = quality_ranker.fit_ranker(docs.drop("quality"), docs.drop("text"), max_labelled=100)
    assert abs(quality_ranker.score_quality(docs, ranker).where("predicted = 0").count() - 200) <= 2


def test_every_text_gets_a_score(docs, spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    scores = quality_ranker.score_quality(docs, quality_ranker.fit_ranker(docs, none)).select("score").collect()
    assert len(scores) == docs.count() and all(r.score == 0.5 for r in scores)


def test_url_rules(spark):
    rules = [url_filter.UrlRule(v, p) for v, p in (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"))]
    rules += [url_filter.UrlRule("block", f"host{i}.org/some/long/path/") for i in range(40)]  # several words of states
    cases = {"http://example.com/en/a?b": "example.com/en/", "https://WWW.Example.com/en/": "www.example.com/en/", "http://a.www.example.com/en/x": "www.example.com/en/",
             "http://notexample.com/en/": "com/", "http://a.net/x.com/": None, "http://com": None, "http://a.net/es": None, "http://a.net/es/#f": "net/es/",
             "no scheme.com/": None, None: None, "": None, "http://x.host39.org/some/long/path/": "host39.org/some/long/path/"}
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in cases], "url string"), rules).collect()
    assert {r.url: r.rule for r in got} == cases
    assert all(r.verdict == next((x.verdict for x in rules if x.pattern == r.rule), "allow") for r in got)
