"""Neighbours against brute force, with many equal vectors and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.nearest import nearest_neighbours


def test_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16)) * 0.4).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(5000, None, 0), (5100, [0.0] * 16, 0), (5200, [None] + [1.0] * 15, 0), (5300, [float("nan")] * 16, 0), (5400, [1.0], 0), (None, [1.0] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")
    got = {}
    for r in nearest_neighbours(table.drop("id"), F.col("id") % 20 == 0, sample=2000).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    assert set(got) == set(range(0, 3000, 20))
    exact = vectors.astype(float)
    found = total = 0
    for q, ranks in got.items():
        far = np.sqrt(np.square(exact - exact[q]).sum(axis=1))
        far[q] = np.inf
        want = [(far[i], i) for i in np.lexsort((np.arange(3000), far))[:10]]
        assert sorted(ranks) == list(range(1, 11)) and [ranks[i] for i in range(1, 11)] == sorted(ranks.values())
        assert all(np.isclose(far[i], s, rtol=1e-12, atol=0) for s, i in ranks.values())
        found += len({i for _, i in want} & {i for _, i in ranks.values()})
        total += 10
    assert found >= 0.95 * total


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    got = nearest_neighbours(spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], schema), F.col("id") == 1).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in got] == [(2, 0.0), (3, 1.414214)]


def test_repeated_rows_count_once(spark):
    rng = np.random.default_rng(13)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 8)))]
    search = lambda rows: nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0, recall=1.0).collect()
    once, often = search(rows), search(rows * 4)
    assert len(once) == 200 and sorted(often) == sorted(once)
