"""Quality rules: plain limits first, then robust outliers among texts of the same language and source.

The minimum covariance determinant estimates a group's centre and spread from the
half of its documents that lie closest together, so that junk, even much of it,
doesn't shape them. Concentration steps find that half: take the documents nearest
to the current centre, estimate again, and repeat while the determinant shrinks.
Each step is a pair of aggregations over all documents; a group's rows are never
brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text_statistics import STATISTICS, with_statistics

#: Smallest spread that counts for each measure: word length, root of the symbol share, log of repeated lines, share of repeated words.
LEAST_SPREAD = (0.3, 0.03, 0.5, 0.05)
#: Words of usual length (5) added to each text, so that a short one may stray further.
USUAL_WORDS = 20
SIZE = len(LEAST_SPREAD)
#: Groups of more rows than this, and than a thousandth of all, are dealt into parts of that size.
LEAST_PART = 1000
ESTIMATE = "place string, centre array<double>, inverse array<double>, size double, n long, rows long"


def measures() -> Column:
    """The vector of measures of a text, from its statistics."""
    length = (F.col("word_chars") + 5 * USUAL_WORDS) / (F.col("n_words") + USUAL_WORDS)
    symbols = F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))
    return F.array(length, symbols, F.log1p("n_dup_lines"), F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)))


def _distance(estimate: str = "") -> Column:
    """Squared Mahalanobis distance of x from the centre, whose columns may be fields of an estimate."""
    off = [F.col("x")[i] - F.col(f"{estimate}centre")[i] for i in range(SIZE)]
    return sum((off[i] * off[j] * F.col(f"{estimate}inverse")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE)), F.lit(0.0))


def _estimates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre, inverse covariance and log determinant of each group, from its sums."""
    least = np.diag(np.square(LEAST_SPREAD))
    for frame in frames:
        n = frame["n"].to_numpy()[:, None]
        centre = frame[[f"s{i}" for i in range(SIZE)]].to_numpy() / n
        second = frame[[f"s{i}{j}" for i in range(SIZE) for j in range(SIZE)]].to_numpy() / n
        spread = second.reshape(-1, SIZE, SIZE) - centre[:, :, None] * centre[:, None, :]
        # the nearest half shows less spread than all: for normal data about a third in four dimensions
        spread = spread * 3 + least
        yield pd.DataFrame({"place": frame["place"], "centre": list(centre), "inverse": list(np.linalg.inv(spread).reshape(-1, SIZE**2)), "size": np.linalg.slogdet(spread)[1], "n": frame["n"], "rows": frame["rows"]})


def large_groups(rows: DataFrame, total: int) -> DataFrame:
    """(place, parts) of the places that hold too many of the rows for one task.

    Rows are given once for each of their places (three). A large place holds over a
    thousandth of the table, so there are some 3000 at most, whatever its size: few
    enough to broadcast.
    """
    size = max(LEAST_PART, total // 1000)
    counted = rows.groupBy("place").agg(F.count("*").alias("n")).where(F.col("n") > size)
    return stored(counted.select("place", F.ceil(F.col("n") / size).alias("parts")))


def _with_part(rows: DataFrame, large: DataFrame) -> DataFrame:
    """Deal the rows of large places by their ``number``, so that they meet the place's estimate in many tasks."""
    parts = rows.join(F.broadcast(large), "place", "left")
    return parts.withColumn("part", F.pmod("number", F.coalesce("parts", F.lit(1)))).drop("parts", "number")


def _to_every_part(groups: DataFrame, large: DataFrame) -> DataFrame:
    """A table with a row for each place, repeated for each part of the place."""
    last = F.coalesce(F.col("parts"), F.lit(1)) - 1
    return groups.join(F.broadcast(large), "place", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("parts")


def robust_estimates(vectors: DataFrame, large: DataFrame) -> DataFrame:
    """Centre, inverse covariance and ``rows`` of each ``place`` by concentration steps over its vectors x, dealt into parts."""
    middle = vectors.groupBy("place").agg(*(F.percentile_approx(F.col("x")[i], 0.5, 1000).alias(f"m{i}") for i in range(SIZE)), F.count("*").alias("n"))
    start = [float(i == j) / LEAST_SPREAD[i] ** 2 for i in range(SIZE) for j in range(SIZE)]
    now = stored(middle.select("place", F.array(*(f"m{i}" for i in range(SIZE))).alias("centre"), F.array(*map(F.lit, start)).alias("inverse"), F.lit(float("inf")).alias("size"), "n", F.col("n").alias("rows")))
    while True:
        measured = vectors.join(_to_every_part(now.select("place", "centre", "inverse"), large), ["place", "part"]).select("place", "part", "x", _distance().alias("d"))
        half = measured.groupBy("place").agg(F.percentile_approx("d", 0.5, 1000).alias("half"), F.count("*").alias("rows"))
        x = F.col("x")
        sums = [F.sum(x[i]).alias(f"s{i}") for i in range(SIZE)] + [F.sum(x[i] * x[j]).alias(f"s{i}{j}") for i in range(SIZE) for j in range(SIZE)]
        near = measured.join(_to_every_part(half, large), ["place", "part"]).where("d <= half").groupBy("place").agg(F.count("*").alias("n"), F.max("rows").alias("rows"), *sums)
        new = stored(near.mapInPandas(_estimates, ESTIMATE))
        shrunk = new.join(now.select("place", F.col("size").alias("before")), "place").where("size < before - 0.01")
        if shrunk.isEmpty():
            return now if new.isEmpty() else new
        now = new


def judge_quality(docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source"), distance: float = 7.0, least_rows: int = 20) -> DataFrame:
    """Add the text statistics, ``base_failed`` and ``kept`` to each document.

    A text fails the base rules with fewer than 10 words, or if over 20 % of its
    words lie in five-word runs that it has more than once. Of the others, those
    further than ``distance`` (Mahalanobis) from the centre of their language and
    source are not kept. With fewer than ``least_rows`` documents a group says too
    little about itself: the squared distance from it then counts by its share of
    that number, and the rest is the distance from its language, which for small
    languages leans on the whole table alike. A null or empty text
    has no words and fails; nulls in the grouping columns are a group of their
    own; input columns with a result's name are replaced.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    made = stored(with_statistics(docs, text).withColumns({"base_failed": base_failed, "number": F.monotonically_increasing_id()}))
    names = [F.col(f"row.`{g}`").cast("string") for g in groups]
    places = [F.to_json(F.struct(F.lit(k).alias("k"), *(n.alias(f"g{i}") for i, n in enumerate(names[:k])))) for k in (2, 1, 0)]
    large = large_groups(made.select(F.explode(F.array(*places)).alias("place")), made.count())
    passed = made.where("not base_failed").select("number", measures().alias("x"), F.explode(F.array(*places)).alias("place"))
    found = robust_estimates(_with_part(passed, large), large)
    out = made.withColumn("x", measures())
    for k, place in enumerate(places):
        own = _to_every_part(found.select("place", F.struct("centre", "inverse", "rows").alias(f"own{k}")), large)
        out = _with_part(out.withColumns({"place": place, "same": F.col("number")}), large).join(own, ["place", "part"], "left")
        out = out.withColumnRenamed("same", "number").drop("place", "part")
    off = _distance("own2.")
    for own in ("own1", "own0"):
        share = F.least(F.col(f"{own}.rows") / least_rows, F.lit(1.0))
        off = share * _distance(f"{own}.") + (1 - share) * off
    results = (*STATISTICS, "base_failed", "kept")
    kept = ~F.col("base_failed") & F.coalesce(off <= distance**2, F.lit(True))
    return out.withColumn("kept", kept).select(*(f"row.`{c}`" for c in docs.columns if c not in results), *results)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for each of the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).drop("text", "lang", "source")
