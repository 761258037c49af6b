"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is built from a bounded sample; every vector then belongs to one leaf. A
query walks the tree best bin first: it descends to the nearest centre, keeps the
others in a priority queue, and goes on from the nearest one left. How many leaves
it visits is calibrated: for a set of trial queries, whose true neighbours one pass
over all vectors finds, visits widen until the wanted share is reached. Spark joins
queries to the vectors of their leaves, and large leaves are split between tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

#: Vectors, and queries, that a task compares with each other.
SHARE = 8192


class Tree:
    """Centres of nested clusters; node 0 is the root, and nodes without children are leaves."""

    def __init__(self, sample: np.ndarray, branches: int = 16, leaf_rows: int = 64, steps: int = 8, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.centres, self.children = [sample.mean(axis=0) if len(sample) else np.zeros(0)], [np.zeros(0, np.int64)]
        waiting = [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            distinct = np.unique(rows, axis=0) if len(rows) > leaf_rows else rows[:1]
            if len(distinct) < 2:
                continue
            centres = distinct[rng.choice(len(distinct), min(branches, len(distinct)), replace=False)]
            for _ in range(steps):
                own = nearest_centre(rows, centres)
                kept = np.unique(own)
                centres = np.stack([rows[own == k].mean(axis=0) for k in kept])
            own = nearest_centre(rows, centres)
            kept = np.unique(own)
            if len(kept) < 2:
                continue
            self.children[node] = np.arange(len(kept)) + len(self.centres)
            for k in kept:
                waiting.append((len(self.centres), rows[own == k]))
                self.centres.append(centres[k])
                self.children.append(np.zeros(0, np.int64))
        self.centres = np.stack(self.centres)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root, always to the nearest centre."""
        out, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            children = self.children[node]
            if not len(children) or not len(rows):
                out[rows] = node
                continue
            own = nearest_centre(vectors[rows], self.centres[children])
            waiting += [(int(child), rows[own == k]) for k, child in enumerate(children)]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while len(self.children[node]):
                children = self.children[node]
                far = np.square(self.centres[children] - query).sum(axis=1)
                best = int(far.argmin())
                for k, child in enumerate(children):
                    if k != best:
                        heapq.heappush(queue, (float(far[k]), int(child)))
                node = int(children[best])
            yield node


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def without_copies(frame: pd.DataFrame) -> pd.DataFrame:
    """The rows of one leaf or partition, each number with the same vector once."""
    again = frame["id"].duplicated(keep=False)
    if not again.any():
        return frame
    names = frame.loc[again, "id"].astype(str) + " " + frame.loc[again, "x"].map(lambda x: np.asarray(x).tobytes().hex())
    return frame.drop(index=names.index[names.duplicated()])


def nearest_rows(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, among=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, places and exact distances of its k nearest vectors, ties to the smaller id, itself left out.

    ``among`` gives, for a range of queries, which vectors each may find.
    """
    squares = np.square(vectors).sum(axis=1)
    slack = 1e-9 * (squares.max() + 1)
    for at in range(0, len(queries), 64):
        part = queries[at : at + 64]
        rough = squares - 2 * part @ vectors.T
        if among is not None:
            rough[~among(at, at + 64)] = np.inf
        for q, name, far in zip(part, own[at : at + 64], rough, strict=True):
            far[ids == name] = np.inf
            limit = np.partition(far, k - 1)[k - 1] if len(far) > k else np.inf
            near = np.flatnonzero((far <= limit + slack) & (far < np.inf))
            exact = np.sqrt(np.square(vectors[near] - q).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            yield near[best], exact[best]


def bundles(held: dict[int, int]) -> dict[int, tuple[int, int]]:
    """First bundle and number of bundles of each leaf: small neighbouring leaves share one, a large leaf has several."""
    out, bundle, room = {}, 0, SHARE
    for leaf, n in sorted(held.items()):
        if n > room:
            bundle, room = bundle + 1, SHARE
        parts = -(-n // SHARE)
        out[leaf] = (bundle, parts)
        bundle, room = (bundle, room - n) if parts == 1 else (bundle + parts, SHARE)
    return out


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(id, x) of the vectors that can be searched: of the table's usual length, all components finite, not all zero."""
    x = F.col(embedding).cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("x")).where(good & F.col(vec_id).isNotNull())
    usual = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("x") == (usual.n if usual else 0))


def calibrated_visits(rows: DataFrame, tree: Tree, trials: pd.DataFrame, k: int, recall: float) -> int:
    """Leaves that a query must visit so that the trial queries find this share of their true neighbours."""
    queries, names = _matrix(trials["x"]), trials["id"].to_numpy()

    def local(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                frame = without_copies(frame)
                vectors, ids = _matrix(frame["x"]), frame["id"].to_numpy()
                for q, (near, far) in enumerate(nearest_rows(queries, names, vectors, ids, k)):
                    yield pd.DataFrame({"q": q, "id": ids[near], "leaf": frame["leaf"].to_numpy()[near], "score": far})

    found = rows.mapInPandas(local, "q long, id long, leaf long, score double").distinct()
    best = Window.partitionBy("q").orderBy("score", "id")
    true = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("q", "leaf").toPandas()
    if true.empty:
        return 1
    order = [{leaf: n for n, leaf in enumerate(tree.visits(q), 1)} for q in queries]
    needed = np.sort([order[q][leaf] for q, leaf in zip(true["q"], true["leaf"], strict=True)])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])


def nearest_neighbours(vectors: DataFrame, is_query, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 10, recall: float = 0.98, sample: int = 50_000, trials: int = 200) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors of each vector for which ``is_query`` (a condition on ``id``) holds.

    The score is the Euclidean distance in double precision; ties go to the
    smaller number. The tree comes from at most ``sample`` vectors, chosen by
    hash, and its visits are calibrated on ``trials`` vectors to the given recall.
    Vectors without a number, null, zero, of unusual length, or with null or
    non-finite components take no part. Rows with a query's own number are not its
    neighbours, and equal rows count once. A table with too few vectors gives as many neighbours as there are.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, vec_id, embedding)
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    if drawn.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = spark.sparkContext.broadcast(Tree(_matrix(drawn["x"])))

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(leaf=tree.value.leaves(_matrix(frame["x"]))) if len(frame) else frame.assign(leaf=0)

    kind = rows.schema["x"].dataType.simpleString()
    placed = stored(rows.mapInPandas(leaves, f"id long, x {kind}, leaf long"))
    visits = calibrated_visits(placed, tree.value, drawn.iloc[:trials], k, recall)
    # one row for each leaf; the tree bounds their number
    held = {x.leaf: x.n for x in placed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}
    dealt = bundles(held)

    def walks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every bundle that holds leaves it visits."""
        for frame in frames:
            out = []
            for name, x in zip(frame["id"], frame["x"], strict=True):
                seen, total, own = 0, 0, {}
                for leaf in tree.value.visits(np.asarray(x, np.float64)):
                    if seen >= visits and total > k:
                        break
                    seen, total = seen + 1, total + held.get(leaf, 0)
                    first, parts = dealt.get(leaf, (0, 0))
                    for bundle in range(first, first + parts):
                        own.setdefault(bundle, []).append(leaf)
                out += [(name, x, bundle, leaves) for bundle, leaves in own.items()]
            yield pd.DataFrame(out, columns=["id", "x", "bundle", "visited"])

    queries = stored(placed.where(is_query).mapInPandas(walks, f"id long, x {kind}, bundle long, visited array<long>"))
    # a bundle with many queries is searched by several tasks, each with a share of them
    asked = queries.groupBy("bundle").agg(F.ceil(F.count("*") / SHARE).alias("askers"))
    queries = queries.join(asked, "bundle").withColumn("asker", F.pmod(F.xxhash64("id"), "askers"))
    homes = F.broadcast(spark.createDataFrame([(leaf, *x) for leaf, x in dealt.items()], "leaf long, first long, parts long"))
    members = placed.select("id", "x", "leaf").join(homes, "leaf").withColumn("bundle", F.col("first") + F.pmod(F.xxhash64("id"), "parts"))
    members = members.join(asked, "bundle").withColumn("asker", F.explode(F.sequence(F.lit(0).cast("long"), F.col("askers") - 1)))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            right = without_copies(right)
            ids, names = right["id"].to_numpy(), left["id"].to_numpy()
            leaves, place = np.unique(right["leaf"].to_numpy(), return_inverse=True)
            seen = [np.isin(leaves, x) for x in left["visited"]]
            among = lambda a, b: np.stack(seen[a:b])[:, place]
            for name, (near, far) in zip(names, nearest_rows(_matrix(left["x"]), names, _matrix(right["x"]), ids, k, among), strict=True):
                out.append(pd.DataFrame({"query_id": name, "vec_id": ids[near], "score": far}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    key = ["bundle", "asker"]
    found = queries.select("id", "x", "visited", *key).groupBy(key).cogroup(members.select("id", "x", "leaf", *key).groupBy(key))
    found = found.applyInPandas(search, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector of the folder's ``embeddings``."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 100 == 0)
