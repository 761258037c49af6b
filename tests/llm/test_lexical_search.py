"""Ranked search against scores worked out term by term, over made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import lexical_search, texts

DOCS, ITEMS = "doc_id long, text string, score string", "item_id string, text string, rank int"


def by_force(docs, items, most):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    split = lambda t: term.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    bags = [(d, Counter(split(t))) for d, t in docs]
    filled, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for d, b in bags:
            m = 25 + (75 * b.total() * filled) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1))) * ((10**9 * b[t]) // (1000 * b[t] + 8 * m)) for t in split(text) if b[t])
            scored += [(-score, d is None, d)] if score > 0 else []
        ranked = sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:most]
        out += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(ranked)]
    return Counter(out)


@pytest.mark.parametrize("item_bytes", [1 << 20, 400])
def test_ranks_equal_plain_python(spark, item_bytes):
    rng = random.Random(13)
    words = ["a", "A", "É", "é", "ab", "x-y", "日本", "don't", "Z9", "\x7f", "ſ", "K"] + ["".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(60)]
    text = lambda most: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", ", ", "_", "\x00"]) for _ in range(rng.randint(0, most)))
    docs = [(i, text(60)) for i in range(200)] + [(None, "a ab é"), (300, None), (301, ""), (302, "?!"), (303, "w" * 400 + " ab"), (304, text(3000))]
    docs += [docs[5], docs[5], (400, docs[5][1])]
    items = [(f"i{i}", text(30)) for i in range(20)] + [("none", None), ("empty", ""), (None, "ab ab é"), ("i3", "A a"), ("absent", "qqq")]
    found = lexical_search.ranked_documents(spark.createDataFrame([(*d, "x") for d in docs], DOCS), spark.createDataFrame([(*i, 1) for i in items], ITEMS), most=4, item_bytes=item_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(tuple(r) for r in found.collect()) == by_force(docs, items, 4)


def test_small_parts_find_the_same(monkeypatch):
    rng = random.Random(14)
    rows = pa.array(["".join(rng.choices("ab é,\n", k=rng.randint(0, 900))) for _ in range(40)] + ["b" * 300 + " a", None])
    items = lexical_search.Items.of(pa.array([1, 2]), ["a b ab ba a", "é éa bb"])
    lengths = np.arange(1, 43)

    def found():
        (_, n, *hits), = lexical_search.found_terms(rows, items)
        return [n, *hits, lexical_search._scores(lengths, *hits, np.arange(1, items.n_terms + 1), 42, 900, items)]

    whole = found()
    monkeypatch.setattr(texts, "PIECE", 50)
    monkeypatch.setattr(lexical_search, "PAIRS", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, found(), strict=True))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "x")], DOCS), spark.createDataFrame([("i", "a", 1)], ITEMS)
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.ranked_documents(docs, items).count() == 1
