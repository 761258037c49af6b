"""Ranked search for a set of texts in all documents, straight from the documents' text.

No index of the documents is made. All terms of the searched-for items form one
Aho-Corasick automaton, which each task gets by broadcast and runs over its
documents. A term stands in it between two blanks, and every character that ends a
term is read as a blank, so only whole terms match. Documents are read twice: once
for the counts over all of them that the weights need, once for the scores. Tasks
pass on only sums by term and their own best documents for each item.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import BLANK, flat, folded, runs, term_parts

#: Bytes of item text that are searched for at a time: it bounds the automaton.
ITEM_BYTES = 1 << 20
#: Term and item pairs that are scored at a time.
PAIRS = 1 << 21
#: Tasks' best documents are first ranked in this many parts for each item.
PARTS = 256
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LAST = np.iinfo(np.int64).max


def terms(text: str | None) -> list[str]:
    """The terms of a text, repeats included, with only A to Z in lower case."""
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@dataclass
class Items:
    """Items searched for together: the automaton of their terms, and for each term the items that have it."""

    automaton: ahocorasick.Automaton
    ids: pa.Array
    n_terms: int
    first: np.ndarray  #: where each term's items begin in the two arrays below
    item: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: list[str | None]) -> Items:
        holders: dict[str, list[tuple[int, int]]] = {}
        for i, text in enumerate(texts):
            for term, repeats in Counter(terms(text)).items():
                holders.setdefault(term, []).append((i, repeats))
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(holders):
            automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
        automaton.make_automaton()
        pairs = np.array([p for held in holders.values() for p in held], np.int64).reshape(-1, 2)
        first = np.cumsum([0, *map(len, holders.values())])
        return cls(automaton, ids, len(holders), first, pairs[:, 0], pairs[:, 1])


def found_terms(texts: pa.Array, items: Items) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Scan texts, some at a time.

    Yields the first text's number, the count of terms in each, and how often
    (third array) which text (first array, from 0) has which item term (second).
    """
    data, bounds = flat(texts)
    for i, j in runs(bounds):
        text, starts = folded(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        begins = np.concatenate([[0], np.cumsum((text[1:] != BLANK) & (text[:-1] == BLANK))])
        keys, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at, part in term_parts(text):
            hits = np.fromiter(items.automaton.iter(part.tobytes().decode("latin-1")) if items.n_terms else (), [("end", np.int64), ("term", np.int64)])
            rows = np.searchsorted(starts, hits["end"] + at, "left") - 1
            new, n = np.unique(rows * items.n_terms + hits["term"], return_counts=True)
            keys, inverse = np.unique(np.concatenate([keys, new]), return_inverse=True)
            times = np.bincount(inverse, np.concatenate([times, n]), len(keys)).astype(np.int64)
        yield i, np.diff(begins[starts]), *np.divmod(keys, max(1, items.n_terms)), times


def _term_counts(docs: DataFrame, items) -> dict[int, tuple[int, int]]:
    """Documents with each item term by its number; by -1 the documents with any term, and all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, total = np.zeros(items.value.n_terms, np.int64), 0, 0
        for batch in batches:
            for _, lengths, _, term, _ in found_terms(batch.column("body"), items.value):
                held += np.bincount(term, minlength=len(held))
                filled, total = filled + int(np.count_nonzero(lengths)), total + int(lengths.sum())
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *seen]), pa.array([filled, *held[seen]]), pa.array([total, *(0 for _ in seen)])], ["term", "docs", "total"])

    sums = docs.select("body").mapInArrow(run, "term long, docs long, total long").groupBy("term").agg(F.sum("docs"), F.sum("total"))
    return {term: (n, total) for term, n, total in sums.collect()}


def _scores(lengths: np.ndarray, row: np.ndarray, term: np.ndarray, times: np.ndarray, weights: np.ndarray, filled: int, total: int, items: Items) -> np.ndarray:
    """The score of each text (down) for each item (across)."""
    damped = 25 + (75 * lengths * filled) // max(1, total)
    worth = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * damped[row]))
    out = np.zeros(len(lengths) * len(items.ids), np.int64)
    count = items.first[term + 1] - items.first[term]
    ends, at = np.cumsum(count), 0
    while at < len(term):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, "right")))
        n = count[at:to]
        pair = np.arange(n.sum()) + np.repeat(items.first[term[at:to]] - (np.cumsum(n) - n), n)
        np.add.at(out, np.repeat(row[at:to] * len(items.ids), n) + items.item[pair], np.repeat(worth[at:to], n) * items.repeats[pair])
        at = to
    return out.reshape(len(lengths), len(items.ids))


def _best(docs: DataFrame, items, weights: np.ndarray, filled: int, total: int, most: int, id_type: str) -> DataFrame:
    """Each task's best documents for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items.value
        best = np.zeros((0, 3), np.int64)  # item, score less than 0, document
        least = np.ones(len(known.ids), np.int64)  # score that an item's documents must have by now
        for batch in batches:
            numbers = batch.column("id").fill_null(LAST).to_numpy()
            for at, lengths, *hits in found_terms(batch.column("body"), known):
                scores = _scores(lengths, *hits, weights, filled, total, known)
                row, item = np.nonzero(scores >= least)
                if not len(row):
                    continue
                best = np.concatenate([best, np.stack([item, -scores[row, item], numbers[at + row]], axis=1)])
                best = best[np.lexsort((best[:, 2], best[:, 1], best[:, 0]))]
                place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
                least[best[place == most - 1, 0]] = -best[place == most - 1, 1]
                best = best[place < most]
        part = np.full(len(best), TaskContext.get().partitionId() % PARTS)
        columns = [pa.array(best[:, 0]), known.ids.take(pa.array(best[:, 0])), pa.array(best[:, 2], mask=best[:, 2] == LAST), pa.array(-best[:, 1]), pa.array(part)]
        yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score", "part"])

    return docs.mapInArrow(run, f"item long, item_id {id_type}, doc_id long, score long, part long")


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``most`` documents that score highest for each item: (item_id, rank, doc_id, score).

    A rare term counts more than a common one, further occurrences in a document
    count less and less, and long documents are damped. The items are searched for
    in groups of about ``item_bytes`` of text, each by two scans of the documents.

    Only documents with a score above 0 rank; equal scores rank by number, those
    without one last. Equal rows rank one by one. A null text has no terms, and an
    item without terms finds nothing. Each row of ``items`` is an item of its own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("body"))
    items = items.select(F.col(item_id).alias("id"), F.col(text).alias("body"))
    id_type, size = items.schema["id"].dataType.simpleString(), items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    groups, found = size // item_bytes + 1, None
    for group in range(groups):
        some = items.where(F.pmod(F.xxhash64("id", "body"), F.lit(groups)) == group).toArrow().combine_chunks()
        ids = some.column("id").combine_chunks()
        held = spark.sparkContext.broadcast(Items.of(ids if isinstance(ids, pa.Array) else pa.concat_arrays(ids.chunks), some.column("body").to_pylist()))
        counts = _term_counts(docs, held)
        filled, total = counts.get(-1, (0, 0))
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(t, (0, 0))[0] + 1))) for t in range(held.value.n_terms)], np.int64)
        best = _best(docs, held, weights, filled, total, most, id_type).withColumn("group", F.lit(group))
        found = best if found is None else found.unionByName(best)
    for within in (["group", "item", "part"], ["group", "item"]):
        order = Window.partitionBy(*within).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that come nearest to each text of the folder's ``benchmark``."""
    return ranked_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
