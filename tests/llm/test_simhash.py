"""Fingerprints and their groups against plain Python over small and dense sets."""

import random
import re

import numpy as np
import xxhash

from ledgerline.llm.simhash_dedup import choose_limits, near_duplicates, near_links
from ledgerline.operators.graph import linked_components


def groups_by_force(values, distance):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def simple_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(200)]
    texts = [None, "", "\n ", "One two", "one  TWO", "É é"] + [" ".join(rng.choices(words, k=rng.randint(3, 200))) for _ in range(40)]
    for _ in range(60):
        copy = rng.choice(texts[6:46]).split()
        copy[rng.randrange(len(copy))] = "new"
        texts.append(" ".join(copy))
    rows = [*enumerate(texts), (5, texts[20]), (None, texts[21])]
    got = near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")).collect()
    prints = {t: simple_fingerprint(t) for _, t in rows}
    roots = groups_by_force(set(prints.values()), 4)
    least = {}
    for d, t in rows:
        root = roots[prints[t]]
        if d is not None:
            least[root] = min(least.get(root, d), d)
    want = [(d, f"{prints[t]:016x}", least[roots[prints[t]]]) for d, t in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=key) == sorted(want, key=key)


def test_dense_group_and_far_prints(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(300)} | {rng.getrandbits(64) for _ in range(300)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "bits long"), 4)
    got = {r.node % (1 << 64): r.component for r in linked_components(links).collect()}
    want = groups_by_force(values, 4)
    names = {}
    for v in values:
        names.setdefault(want[v], set()).add(got.get(v, v - (1 << 64) if v >> 63 else v))
    assert all(len(x) == 1 for x in names.values()) and len(set().union(*names.values())) == len(names)


def test_limits_cover_the_distance():
    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for count in (0, 10, 10**5, 10**8):
        for distance in (0, 1, 4):
            plan = choose_limits(both / 1000 * count, count, distance)
            assert sum(limit + 1 for _, limit in plan) == distance + 1
            assert sorted(b for group, _ in plan for b in group) == list(range(64))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
