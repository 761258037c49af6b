"""Fill-in-the-middle examples against plain Python, and back to the texts, over made-up rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.fill_in_middle import cuts, fill_in_middle, restored
from ledgerline.llm.texts import flat

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ALPHABET = ["a", "bc", " ", "\n", "\x0b", "é", "日本", "😀", "\x85", " ", "<", "<P", ">", "\x00"]


def made_up(seed, count=300):
    rng = random.Random(seed)
    return ["".join(rng.choices(ALPHABET, k=rng.randint(0, 40))) for _ in range(count)]


def example(doc_id, text, unit):
    text = text or ""
    tokens = TOKEN.findall(text) if unit == "token" else list(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    p, m, s = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["token", "character"])
def test_examples_equal_plain_python(spark, unit):
    rows = list(enumerate(made_up(12))) + [(None, "no number é"), (1000, None), (1001, ""), (1002, " \n "), (1003, "has a <S> marker"), (1004, "日本 " * 500_000), (5, "x y"), (5, "x y")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, output string")
    made = fill_in_middle(docs, unit=unit)
    assert made.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = made.withColumn("back", restored(made.output, made.form)).collect()
    assert sorted(map(repr, ((r.doc_id, r.text, *r[2:7]) for r in got))) == sorted(map(repr, ((i, t, *example(i, t, unit)) for i, t in rows)))
    assert all(r.back == (r.text or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_all_cuts_of_a_buffer():
    texts = made_up(13)
    data, bounds = flat(pa.array(texts))
    for draw in range(12):
        found = cuts(data, bounds, np.array([[draw] * len(texts), [7] * len(texts)]))
        for text, (n, prefix, middle, prefix_bytes, middle_bytes) in zip(texts, found.T, strict=True):
            tokens = TOKEN.findall(text)
            a, b = sorted((draw % (len(tokens) + 1), 7 % (len(tokens) + 1)))
            p, m = "".join(tokens[:a]), "".join(tokens[a:b])
            assert (n, prefix, middle, prefix_bytes, middle_bytes) == (len(tokens), len(p), len(m), len(p.encode()), len(m.encode()))


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
