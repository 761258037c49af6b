"""Repeated passages against brute force over small texts with planted copies."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import texts
from ledgerline.llm.substring_dedup import remove_earlier_passages
from ledgerline.llm.suffix_dedup import remove_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed):
    """Made-up texts: shared passages at any place, copies, near copies, loops, and odd rows."""
    rng = random.Random(seed)
    words = ["of", "the", "añb", "x"] + ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(rng.randint(20, 90)) for _ in range(4)]
    out = [None, "", " \n", "a", "x " * 400, "é" * 250, "ab" * 900, "w" * 3000]
    for _ in range(60):
        parts = [prose(rng.randint(0, 60)) for _ in range(3)]
        out.append(rng.choice([" ", "\n", "", "\t "]).join([parts[0], rng.choice(passages), parts[1], rng.choice(passages)[rng.randint(0, 40):], parts[2]]))
    for _ in range(25):
        copy = out[rng.randint(8, 40)].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        out.append(" ".join(copy))
    out += [out[10], out[10], out[11]]
    rows = [(i, t) for i, t in enumerate(out)]
    rng.shuffle(rows)
    return rows + [(3, "a"), (None, out[12]), rows[0]]


def bytes_by_force(rows, length):
    data = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(b[i : i + length] for _, b in data for i in range(len(b) - length + 1))
    out = []
    for d, b in data:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out.append((d, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return Counter(out)


def words_by_force(rows, length):
    data = [(d if d is not None else 1 << 62, d, WORD.findall(t or "")) for d, t in rows]
    first = {}
    for rank, _, w in data:
        for i in range(len(w) - length + 1):
            key = tuple(w[i : i + length])
            first[key] = min(first.get(key, rank), rank)
    out = []
    for rank, d, w in data:
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < rank:
                gone.update(range(i, i + length))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((d, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_equal_brute_force(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame([(d, t, "extra", 7) for d, t in rows], "doc_id long, text string, key string, n_bytes int")
    got = remove_repeated_bytes(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got) == bytes_by_force(rows, 200)
    assert {r.key for r in got} == {"extra"}


@pytest.mark.parametrize("seed", [1, 2])
def test_earlier_passages_equal_brute_force(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame([(d, t, "extra") for d, t in rows], "doc_id long, text string, found string")
    got = remove_earlier_passages(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in got) == words_by_force(rows, 13)


def test_whole_characters_stay_valid(spark):
    rows = corpus(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for row in remove_repeated_bytes(docs, whole_characters=True).collect():
        row.kept.decode()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(docs).count() == 0
    assert remove_earlier_passages(docs).count() == 0
