"""Toxicity by held-out accuracy over made-up prose, some of it with made-up slurs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import texts, toxicity

SLURS = ["blorgface", "snivelkrump", "dungwhistle", "grubnozzle"]
SCHEMA = "doc_id long, text string, score string"


def prose(rng, n):
    return " ".join("".join(rng.choices(["ta", "re", "no", "mi", "és", "lu", "pa"], k=rng.randint(1, 4))) for _ in range(n))


def with_slurs(rng, text, slurs):
    words = text.split(" ")
    for slur in slurs:
        words.insert(rng.randint(0, len(words)), slur)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(11)
    rows = [(i, prose(rng, rng.randint(3, 400)), int(i % 3 == 0)) for i in range(900)]
    return [(i, with_slurs(rng, t, rng.choices(SLURS, k=2)) if toxic else t, toxic) for i, t, toxic in rows]


def test_held_out_texts_and_misspellings(spark, labelled):
    rng = random.Random(12)
    odd = [(1000, None), (1001, ""), (1002, " \n?!"), (None, "you blorgface, you snivelkrump"), (1003, with_slurs(rng, prose(rng, 5000), ["dungwhistle", "grubnozzle"])), (1004, "x" * 3_000_000), (5, labelled[5][1])]
    misspelt = [(2000 + i, with_slurs(rng, prose(rng, 60), ["blorgfacce", "snivelkrumpp", "DUNGWHISTEL"])) for i in range(30)]
    docs = spark.createDataFrame([(*r[:2], "old") for r in labelled] + [(*r, "old") for r in odd + misspelt], SCHEMA)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in labelled if i % 5] + [(None, 1), (1000, None), (7, 0), (99999, 1)], "doc_id long, toxic int")
    made = toxicity.toxicity(docs, labels)
    assert made.columns == ["doc_id", "text", "score", "predicted"]
    rows = made.collect()
    assert len(rows) == len(labelled) + len(odd) + len(misspelt)
    got = {r.doc_id: r for r in rows}
    held_out = [(got[i].predicted, toxic) for i, _, toxic in labelled if i % 5 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.95
    assert np.mean([got[i].predicted for i, _ in misspelt]) > 0.9
    assert [got[i].score for i in (1000, 1001, 1002)] == [0, 0, 0] and got[None].predicted == got[1003].predicted == 1 and not got[1004].predicted
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_small_parts_score_the_same(monkeypatch, labelled):
    adds = np.random.default_rng(1).normal(size=toxicity.VECTORS + 1)
    rows = pa.array([t for _, t, _ in labelled[:50]] + [None, "a"])
    whole = toxicity.scores(rows, adds)
    monkeypatch.setattr(texts, "PIECE", 500)
    monkeypatch.setattr(toxicity, "HALF", 100)
    assert np.allclose(whole, toxicity.scores(rows, adds))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", ""), (2, None, "")], SCHEMA)
    label = lambda *rows: spark.createDataFrame(list(rows), "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.toxicity(docs, label()).collect()] == [0, 0]
    assert [r.predicted for r in toxicity.toxicity(docs, label((1, 1))).collect()] == [1, 0]
    assert toxicity.toxicity(docs.limit(0), label((1, 1))).count() == 0
