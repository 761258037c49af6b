"""SimHash near-duplicates by a generalised pigeonhole search.

Two fingerprints within ``distance`` bits are, in at least one of several groups
of bits, within that group's own limit, if the limits add up to ``distance`` less
the number of groups, plus one. Limits need not be equal: groups whose values are
common get a small limit (or none), selective ones a larger one. Correlated bits
go into one group, and dynamic programming over the expected numbers of
candidates and lookups chooses the limits. Each fingerprint looks up all values
within the limit, and candidates are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.texts import flat, mix
from ledgerline.operators.graph import linked_components

#: Members of a bucket that one task compares with the bucket's lookups.
SHARE = 4096
#: Pairs compared at a time.
PAIRS = 1 << 21
#: Shingles whose bits are counted at a time.
SHINGLES = 1 << 16


def fingerprint(data: bytes, words: int = 4, seed: int = 42) -> int:
    """64 bits, each set if it is in over half the hashes of the text's word shingles; 0 without words."""
    found = data.lower().split()  # of bytes: A-Z only, and white space from tab to carriage return
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(found))
    counts, total = np.zeros(64, np.int64), len(found) - size + 1
    for at in range(0, total, SHINGLES):
        to = min(total, at + SHINGLES)
        spans = zip(starts[at:to].tolist(), ends[at + size - 1 : to + size - 1].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int((np.uint64(1) << np.flatnonzero(2 * counts > total).astype(np.uint64)).sum(dtype=np.uint64))


def with_fingerprints(docs: DataFrame, text: str, words: int) -> DataFrame:
    """The documents as (row, bits): all their columns as one, and the text's fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat(batch.column("body"))
            bits = [fingerprint(data[a:b].tobytes(), words) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.array(bits, np.uint64).view(np.int64))], ["row", "bits"])

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns), F.lit(True).alias("_")).alias("row"), F.col(text).alias("body"))
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, bits long")


def _bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints of a task have both bits set, for each pair of bits."""
    total = np.zeros((64, 64))
    for batch in batches:
        bits = np.unpackbits(batch.column("bits").to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(total.ravel().astype(np.int64))], ["cell", "n"])


def group_bits(both: np.ndarray, count: int, groups: int) -> list[list[int]]:
    """Deal 64 bits into equal groups, correlated ones together."""
    share = np.diag(both) / count
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / count - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(64)), []
    for k in range(groups):
        own = [min(left, key=lambda b: (share[b] * (1 - share[b]), b))]
        left.remove(own[0])
        while len(own) < (64 - sum(map(len, out))) // (groups - k):
            own.append(max(left, key=lambda b: (related[b, own].sum(), -b)))
            left.remove(own[-1])
        out.append(own)
    return out


def choose_limits(both: np.ndarray, count: int, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their limits (-1: not looked up), the cheapest by expected lookups and candidates."""
    share = np.diag(both) / max(count, 1)
    differ = 2 * share * (1 - share)

    def costs(group: list[int]) -> list[float]:
        near = np.zeros(distance + 2)
        near[0] = 1
        for b in group:  # chance that two fingerprints differ in so many of the bits
            near = near * (1 - differ[b]) + np.concatenate([[0], near[:-1]]) * differ[b]
        # a lookup is a row that moves between tasks and costs as much as hundreds of comparisons
        return [0.0] + [count * sum(comb(len(group), k) for k in range(t + 1)) + count**2 * near[: t + 1].sum() / 300 for t in range(distance + 1)]

    best = (float("inf"), [])
    for groups in range(1, distance + 2):
        dealt = group_bits(both, max(count, 1), groups)
        # over groups so far and the sum of (limit + 1): least cost and its limits
        table = {0: (0.0, [])}
        for group in dealt:
            each = costs(group)
            table = {
                total: min(((cost + each[total - used], [*limits, total - used - 1]) for used, (cost, limits) in table.items() if 0 <= total - used <= distance + 1), default=(float("inf"), []))
                for total in range(distance + 2)
            }
        cost, limits = table[distance + 1]
        best = min(best, (cost, list(zip(dealt, limits, strict=True))), key=lambda x: x[0])
    return best[1]


def _lookups(plan: list[tuple[list[int], int]]):
    """Rows (bucket, bits, member) for each fingerprint: itself in each group, and its lookups nearby."""
    parts = []
    for k, (group, limit) in enumerate(plan):
        if limit >= 0:
            one = [np.uint64(1 << b) for b in group]
            flips = [np.uint64(sum(map(int, c))) for t in range(limit + 1) for c in combinations(one, t)]
            parts.append((np.uint64(sum(1 << b for b in group)), np.uint64(k + 1), np.array(flips, np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_bits = batch.column("bits").to_numpy().view(np.uint64)
            for mask, k, flips in parts:
                step = max(1, (1 << 19) // len(flips))
                for at in range(0, len(all_bits), step):
                    bits = all_bits[at : at + step]
                    bucket = mix(((bits & mask)[:, None] ^ flips[None, :]) + k * np.uint64(0x9E3779B97F4A7C15)).ravel()
                    member = np.tile(np.arange(len(flips)) == 0, len(bits))
                    yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(np.repeat(bits, len(flips)).view(np.int64)), pa.array(member)], ["bucket", "bits", "member"])

    return run


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as these do, one a node at most."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], least)
        np.minimum.at(new, label[y], least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    own = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[own], nodes[label[own]]


def _linked(distance: int):
    """Compare lookups with members bucket by bucket (rows sorted by bucket, members first)."""

    def compare(bucket: np.ndarray, bits: np.ndarray, member: np.ndarray) -> Iterator[pa.RecordBatch]:
        first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        size = np.diff(np.append(first, len(bucket)))
        members = np.add.reduceat(member.astype(np.int64), first)
        start, count = np.repeat(first, size), np.repeat(members, size)
        rows = np.flatnonzero(count)
        total = np.cumsum(count[rows])
        at = 0
        while at < len(rows):
            to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, "right")))
            own = rows[at:to]
            n = count[own]
            left = np.repeat(own, n)
            right = np.repeat(start[own], n) + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
            a, b = bits[left], bits[right]
            near = (a != b) & (np.bitwise_count(a ^ b) <= distance)
            if near.any():
                a, b = _spanning(a[near], b[near])
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            at = to

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column("bucket").to_numpy(), batch.column("bits").to_numpy().view(np.uint64), batch.column("member").to_numpy(zero_copy_only=False)]
            held = [np.concatenate(x) for x in zip(held, new, strict=True)] if held else new
            done = int(np.searchsorted(held[0], held[0][-1]))  # the last bucket may go on
            members = int(held[2][done:].sum())
            if done:
                yield from compare(*(x[:done] for x in held))
                held = [x[done:] for x in held]
            elif len(held[0]) > members + SHARE:  # a large bucket: its members stay, the lookups so far are done with
                yield from compare(*held)
                held = [x[:members] for x in held]
        if held:
            yield from compare(*held)

    return run


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints (bits, distinct) within ``distance`` of each other, directly or by others."""
    cells = prints.mapInArrow(_bit_pairs, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros(4096)
    both[cells["cell"]] = cells["n"]
    plan = choose_limits(both.reshape(64, 64), prints.count(), distance)
    rows = prints.mapInArrow(_lookups(plan), "bucket long, bits long, member boolean")
    # a bucket with many members is dealt to several tasks, each with a share of the members and all lookups
    large = rows.where("member").groupBy("bucket").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares")).where("shares > 1")
    dealt = rows.join(large, "bucket", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    every = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    own = F.pmod(F.xxhash64("bits"), F.col("shares"))
    dealt = dealt.withColumn("share", every).withColumn("member", F.col("member") & (own == F.col("share")))
    bucket = F.when(F.col("shares") == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", "share"))
    dealt = dealt.select(bucket.alias("bucket"), "bits", "member").repartition("bucket").sortWithinPartitions("bucket", F.desc("member"))
    return dealt.mapInArrow(_linked(distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 4, distance: int = 4) -> DataFrame:
    """Add each document's ``fingerprint`` (hexadecimal) and ``component_id``, the smallest number linked to it.

    Documents link where their fingerprints differ in at most ``distance``
    bits, and links are transitive. Null, empty and blank texts have the
    fingerprint zero and link like any other. Documents without a number have
    their group's smallest, or null if it has none. Input columns with a
    result's name are replaced.
    """
    made = stored(with_fingerprints(docs, text, words))
    prints = made.groupBy("bits").agg(F.min(F.col(f"row.{doc_id}")).alias("least"))
    groups = linked_components(near_links(prints.select("bits"), distance))
    prints = prints.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = prints.groupBy("component").agg(F.min("least").alias("component_id"))
    named = prints.join(least, "component").select("bits", "component_id")
    results = ("fingerprint", "component_id")
    rest = [f"row.`{c}`" for c in docs.columns if c not in results]
    return made.join(named, "bits").select(*rest, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and group of each of the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
