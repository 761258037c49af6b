"""Text statistics against plain Python, and outliers among made-up prose."""

import random
import re
from collections import Counter

import numpy as np

from ledgerline.llm import quality_rules
from ledgerline.llm.quality_rules import judge_quality
from ledgerline.llm.text_statistics import statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def simple_statistics(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


def test_statistics_equal_plain_python():
    rng = random.Random(8)
    for k in range(300):
        text = "".join(rng.choice(["a", "é ", "b", "\n", " ", "\t", "#x ", "\x0b", " ", "日"]) for _ in range(rng.randint(0, 200 if k else 5000)))
        assert statistics(np.frombuffer(text.encode(), np.uint8)) == simple_statistics(text), text


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.choice([2, 3, 4, 5, 6, 7, 8]))) for _ in range(500)]
    rows = []
    for i in range(1500):
        text = " ".join(rng.choices(words, k=rng.randint(12, 400)))
        junk = i % 5 == 0
        rows.append((i, text.replace(" ", " | ") if junk else text, rng.choice(["en", None]), "big" if i % 3 else f"s{i % 7}", junk))
    rows += [(-1, None, None, None, None), (-2, "", "en", "big", None), (-3, "too few words", "en", "big", None), (-4, "one two three four five " * 9, "en", "big", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, junk boolean, kept int")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].base_failed and not got[i].kept for i in (-1, -2, -3, -4))
    assert all(r.kept != r.junk for i, r in got.items() if i >= 0)


def test_small_sources_keep_their_own_style(spark):
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdefgh", k=rng.choice([2, 3, 4, 5, 6, 7, 8]))) for _ in range(500)]
    sizes = {"prose": 600, "tables of 25": 25, "tables of 150": 150, "one table": 1}
    rows = [(i, (" " if source == "prose" else " | ").join(rng.choices(words, k=rng.randint(50, 400))), "en", source) for source, n in sizes.items() for i in range(n)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in got} == {source: n for source, n in sizes.items() if n > 1}


def test_empty_and_tiny_tables(spark):
    schema = "doc_id long, text string, lang string, source string"
    assert judge_quality(spark.createDataFrame([], schema)).count() == 0
    assert judge_quality(spark.createDataFrame([(1, None, None, None)], schema).repartition(1)).first().kept is False
    assert judge_quality(spark.createDataFrame([(1, "a b c d e f g h i j k", None, None)], schema)).first().kept is True


def plain_verdicts(rows, distance=7.0, least_rows=20):
    """The outlier verdict of each (number, text, lang, source) with all rows in memory: estimates by numpy, one group after the other."""
    least = np.square(quality_rules.LEAST_SPREAD)
    vectors = {}
    for i, text, *_ in rows:
        n, chars, symbols, lines, again = simple_statistics(text)
        vectors[i] = np.array([(chars + 100) / (n + 20), np.sqrt(symbols / max(chars, 1)), np.log1p(lines), again / max(n, 1)])
    places = {i: [(lang, source), (lang,), ()] for i, _, lang, source in rows}
    members = {place: np.stack([vectors[i] for i in vectors if place in places[i]]) for own in places.values() for place in own}
    middle = lambda x: np.sort(x, axis=0)[(len(x) - 1) // 2]
    far = lambda x, centre, inverse: np.einsum("...i,ij,...j", x - centre, inverse, x - centre)
    now = {place: (middle(x), np.diag(1 / least), np.inf) for place, x in members.items()}
    shrunk = True
    while shrunk:
        shrunk = False
        for place, x in members.items():
            centre, inverse, size = now[place]
            d = far(x, centre, inverse)
            near = x[d <= middle(d)]
            spread = np.cov(near.T, bias=True) * 3 + np.diag(least)
            now[place] = near.mean(axis=0), np.linalg.inv(spread), np.linalg.slogdet(spread)[1]
            shrunk |= bool(now[place][2] < size - 0.01)
    kept = {}
    for i, own in places.items():
        off = far(vectors[i], *now[()][:2])
        for place in (own[1], own[0]):
            share = min(len(members[place]) / least_rows, 1)
            off = share * far(vectors[i], *now[place][:2]) + (1 - share) * off
        kept[i] = bool(off <= distance**2)
    return kept


def test_verdicts_equal_plain_estimates_however_groups_are_dealt(spark, monkeypatch):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=rng.choice([2, 3, 4, 5, 6, 7, 8]))) for _ in range(3000)]
    rows = []
    for i in range(900):
        joint = rng.choice([" "] * 8 + [" | ", " # ", "\n"])
        text = joint.join(rng.choices([w * rng.choice([1, 1, 1, 4]) for w in words[:: rng.choice([1, 7])]], k=rng.randint(30, 200)))
        rows.append((i, text, rng.choice(["en", "de"]), "big" if i % 3 else f"s{i % 40}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    expected = plain_verdicts(rows)
    assert 0 < sum(expected.values()) < len(expected)
    for part in (1000, 50):
        monkeypatch.setattr(quality_rules, "LEAST_PART", part)
        assert {r.doc_id: r.kept or r.base_failed for r in judge_quality(docs).collect()} == {i: kept or judged_failed(text) for (i, text, *_), kept in zip(rows, expected.values(), strict=True)}


def judged_failed(text):
    n, *_, again = simple_statistics(text)
    return n < 10 or 100 * again > 20 * n
