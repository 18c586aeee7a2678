"""The corpus pipeline stage by stage: each stage drops what it is for and leaves all other documents as they are."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from cinefm.llm import piece_sampler
from cinefm.llm.stored import stored

DRAW = random.Random(11)
VOCABULARY = ["".join(DRAW.choice("bdfgklmnprst") + DRAW.choice("aeiou") for _ in range(DRAW.randint(2, 4))) for _ in range(4000)]


def prose(n: int) -> list[str]:
    """Made-up words that share nothing with any other call."""
    return DRAW.sample(VOCABULARY, n)


def lines(words: list[str], size: int) -> str:
    return "\n".join(" ".join(words[i:i + size]).capitalize() for i in range(0, len(words), size))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents' texts after each stage, by id."""
    first, second, third, fourth, passage = prose(150), prose(150), prose(150), prose(150), prose(30)
    edited = [*first[:70], "changed", *first[71:]]
    texts = {
        1: lines(first, 15), 2: lines(second, 15), 3: lines(edited, 15),  # 3 repeats nearly every line of 1
        4: "BUY NOW | HOME | NEWS | MORE | <<<\n" * 12, 5: lines(third, 15) + "\n" + " ".join(passage),
        6: lines(fourth, 15) + "\n" + lines(first[:15], 15), 7: lines(second, 22),  # 7 is 2 with other line breaks
        8: None, 9: "", 10: "Too short.",
    }
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("item", " ".join(passage)), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    found = {"documents": texts}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        found[name] = {r.doc_id: r for r in docs.collect()}
    return found


def test_stages_drop_what_they_are_for(stages):
    kept = {name: set(rows) for name, rows in stages.items()}
    assert kept["quality rules"] == {1, 2, 3, 5, 6, 7}
    assert kept["line dedup"] == {1, 2, 5, 6, 7}
    assert kept["near duplicates"] == {1, 2, 5, 6}
    assert kept["benchmark decontamination"] == kept["pieces"] == {1, 2, 6}


def test_kept_texts_lose_repeated_lines_alone(stages):
    texts, last = stages["documents"], stages["benchmark decontamination"]
    assert last[1].text == texts[1] and last[2].text == texts[2]
    assert last[6].text.strip() == texts[6].rsplit("\n", 1)[0]
    assert all(r.n_chars == len(r.text) and r.source == "made up" for r in last.values())


def test_pieces_give_the_texts_back(spark, stages):
    rows = [(i, list(r.pieces)) for i, r in stages["pieces"].items()]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    back = spark.createDataFrame(rows, "doc_id bigint, pieces array<int>").select("doc_id", piece_sampler.decode_pieces("pieces", model).alias("text"))
    assert {r.doc_id: r.text for r in back.collect()} == {i: r.text for i, r in stages["pieces"].items()}
