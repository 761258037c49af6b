"""Windows of text that occur elsewhere too, found exactly and without a row for each window.

A window is ``length`` consecutive symbols (bytes or words) of one text. Of the
``core``-symbol strings in a window, the one with the smallest hash is its
anchor, so equal windows have equal anchors at the same place. Consecutive
windows with one anchor make a block, and a corpus has tens of times fewer
blocks than windows. Each round groups strings and takes longer ones:

1. Blocks by anchor: a block whose anchor is nowhere else has no window that is.
2. Blocks by anchor and span (all symbols of the block's windows): where the
   span occurs again, all its windows do. That settles nearly all blocks.
3. Of the rest, and of one block for each settled span beside them, the
   windows in small groups, again by common part and span, and at last one by
   one. Only this round reads texts again.

All grouping is by hashed strings with partial aggregation, and joins go from
rows to one row a string, so no task ever holds all copies of a string.
Names are 64-bit hashes, two for all but the last step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.texts import PIECE, Names, flat, runs, sheets

#: ``place`` holds a block's first and last window start and its anchor in one number, as shuffles move many blocks.
BLOCK = "key long, rank long, place long"


@dataclass(frozen=True)
class Search:
    """length: symbols in a window, below 65536; core: in an anchor; group: windows that the second round takes together, 8 at most."""

    symbols: Callable
    length: int
    core: int
    group: int


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of this many values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return values if reach == width else np.minimum(values[: reach - width], values[width - reach :])


def blocks(names: Names, bounds: np.ndarray, length: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start, anchor place and anchor name of each block of a sheet."""
    if names.size < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    cores = names.every(core)
    low = np.uint64(2 * PIECE - 1)
    least = _sliding_least((cores & ~low) | np.arange(len(cores), dtype=np.uint64), length + 1 - core)
    anchor = (least & low).astype(np.int64)
    crossing = np.zeros(names.size + 1, np.int32)
    np.add.at(crossing, np.maximum(bounds[:-1], bounds[1:] + 1 - length), 1)
    np.add.at(crossing, bounds[1:], -1)
    starts = np.flatnonzero(np.cumsum(crossing[: len(anchor)]) == 0)
    anchor = anchor[starts]
    if not len(starts):
        return starts, starts, starts, np.zeros(0, np.uint64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    return starts[new], starts[np.concatenate([new[1:] - 1, [len(starts) - 1]])], anchor[new], cores[anchor[new]]


def _place(first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """First start, and the distances from it to the last start and to the anchor, which are below the window's length."""
    return first << 32 | (last - first) << 16 | (anchor - first)


def _placed(rows: DataFrame) -> DataFrame:
    """The rows with first, last and anchor instead of ``place``."""
    first = F.shiftright("place", 32)
    last = first + F.shiftright("place", 16).bitwiseAND(F.lit(65535))
    return rows.withColumns({"first": first, "last": last, "anchor": first + F.col("place").bitwiseAND(F.lit(65535))}).drop("place")


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})


def _all_blocks(search: Search) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, rank = (batch.column(x).to_numpy() for x in ("key", "rank"))
            for rows, offsets, _, bounds, symbols in sheets(batch.column("body"), search.symbols, search.length - 1):
                names = Names(symbols)
                first, last, anchor, core = blocks(names, bounds, search.length, search.core)
                text = np.searchsorted(bounds, first, "right") - 1
                move, row = (offsets - bounds[:-1])[text], rows[text]
                full = names.at(first, last - first + search.length)
                yield _table(key=key[row], rank=rank[row], place=_place(first + move, last + move, anchor + move), core=core, full=full)

    return run


def _opened_blocks(search: Search) -> Callable:
    """Cut each text's open blocks into groups of ``search.group`` windows, counted from the anchor.

    All windows of a whole group share ``core``. ``left`` and ``right`` hold the
    bytes beside it (the nearest lowest) that the group's windows add to it.
    """
    size = search.group

    def beside(symbols: np.ndarray, nearest: np.ndarray, step: int) -> np.ndarray:
        out = np.zeros(len(nearest), np.uint64)
        for k in range(size - 1):
            at = nearest + k * step
            inside = (at >= 0) & (at < len(symbols))
            out |= np.where(inside, symbols[np.where(inside, at, 0)], 0).astype(np.uint64) << np.uint64(8 * k)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, rank = (batch.column(x).to_numpy() for x in ("key", "rank"))
            ends, held = ranges(batch.column("held"), 3)
            for rows, offsets, end, bounds, symbols in sheets(batch.column("body"), search.symbols, 2 * search.length - 1):
                own = held[:, ends[rows[0]] : ends[rows[-1] + 1]]
                text = np.repeat(np.arange(len(rows)), np.diff(ends[rows[0] : rows[-1] + 2]))
                if len(rows) == 1:  # of a long text, the blocks that start in this part
                    here = (own[0] >= offsets[0]) & (own[0] < end)
                    own, text = own[:, here], text[here]
                move = (offsets - bounds[:-1])[text]
                first, last, anchor = own - move
                near, far = (anchor - last) // size, (anchor - first) // size
                count = far - near + 1
                block = np.repeat(np.arange(len(first)), count)
                shared = anchor[block] - size * (near[block] + np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count))
                low, high = np.maximum(first[block], shared - size + 1), np.minimum(last[block], shared)
                names = Names(symbols)
                table = {"core": names.at(shared, search.length + 1 - size), "full": names.at(low, high - low + search.length)}
                if size > 1:
                    table |= {"left": beside(symbols, shared - 1, -1), "right": beside(symbols, shared + search.length + 1 - size, 1)}
                else:
                    table |= dict.fromkeys(("left", "right"), np.zeros(len(low), np.int64))
                row, move = rows[text[block]], move[block]
                yield _table(key=key[row], rank=rank[row], place=_place(low + move, high + move, shared + move), **table)

    return run


def _found_again(rows: DataFrame) -> DataFrame:
    """The rows whose core is in more than one place, with that number of places (``all``)."""
    cores = rows.groupBy("core").agg(F.count("*").alias("all")).where("all > 1")
    return rows.join(cores.hint("shuffle_hash"), "core")


def _judged(rows: DataFrame, covered: Column, *kept: str) -> DataFrame:
    """Blocks that are ``covered`` as their span is, and those that are ``open``, as other spans have their core too, with the columns ``kept``."""
    # named by one column of its own, so that a core with many copies can be split between tasks
    shared = _found_again(rows).withColumn("span", F.xxhash64("core", "full")).drop("full")
    spans = shared.groupBy("span").agg(F.count("*").alias("n"), F.min("rank").alias("least"))
    judged = shared.join(spans.hint("shuffle_hash"), "span")
    judged = judged.withColumns({"covered": covered, "open": (F.col("all") > F.col("n")) & (F.col("rank") == F.col("least"))})
    return stored(_placed(judged.where("covered or open")).select("key", "first", "last", "anchor", "covered", "open", *kept))


def _single_windows(rows: DataFrame, covered: Column) -> DataFrame:
    """The windows, each named by its core, that are ``covered``."""
    names = rows.groupBy("core").agg(F.count("*").alias("n"), F.min("rank").alias("least")).where("n > 1")
    return _placed(rows.join(names.hint("shuffle_hash"), "core").where(covered))


def repeated_windows(texts: DataFrame, search: Search, covered: Column) -> DataFrame:
    """Add to texts (key, rank, body, ...) the array ``found`` of ranges of window starts that are ``covered``.

    ``covered`` is a condition on ``n``, the number of places of a string,
    ``least``, the smallest rank of a text that has it, and ``rank``, the
    text's own. Texts with equal keys must be equal in body and rank.
    """
    blocks = _judged(texts.select("key", "rank", "body").mapInArrow(_all_blocks(search), f"{BLOCK}, core long, full long"), covered)
    held = blocks.where("open").groupBy("key").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("held"))
    opened = texts.select("key", "rank", "body").join(held, "key").mapInArrow(_opened_blocks(search), f"{BLOCK}, core long, full long, left long, right long")
    found = [blocks.where("covered")]
    if search.group > 1:
        opened = _judged(opened, covered, "rank", "core", "left", "right")
        found.append(opened.where("covered"))
        # a window k places before the last of its group takes k bytes from the left, and the others from the right
        opened = opened.where("open").withColumn("first", F.explode(F.sequence("first", "last"))).withColumn("k", F.col("anchor") - F.col("first"))
        left = F.expr("left & (shiftleft(1L, int(8 * k)) - 1)")
        right = F.expr(f"right & (shiftleft(1L, int(8 * ({search.group - 1} - k))) - 1)")
        opened = opened.select("key", "rank", F.shiftleft("first", 32).alias("place"), F.xxhash64("core", "k", left, right).alias("core"))
    found.append(_single_windows(opened, covered))
    ranges = reduce(DataFrame.unionByName, [x.select("key", "first", "last") for x in found])
    return texts.join(ranges.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("found")), "key", "left").withColumn(
        "found", F.coalesce("found", F.array().cast("array<struct<first: long, last: long>>"))
    )


def marked(count: int, found: np.ndarray, length: int) -> np.ndarray:
    """Which of a text's symbols lie in a window that starts in one of the ranges (firsts, lasts)."""
    edges = np.zeros(count + 1, np.int32)
    np.add.at(edges, found[0], 1)
    np.add.at(edges, found[1] + length, -1)
    return np.cumsum(edges[:count]) > 0


def ranges(lists: pa.Array, fields: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each row's ranges, and all ranges as one row for each field."""
    ends, parts = lists.offsets.to_numpy(), lists.flatten()
    return ends - ends[0], np.stack([parts.field(k).to_numpy() for k in range(fields)])


def keyed(docs: DataFrame, text: str, rank: Column | None = None) -> DataFrame:
    """Documents as (key, rank, body, row): the row holds all other columns, whatever their names are.

    Without a rank of their own, documents rank by key.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    key = F.xxhash64(*([] if rank is None else [rank]), *(F.col(f"`{c}`") for c in docs.columns if docs.schema[c].dataType.typeName() != "map"))
    return docs.select(
        key.alias("key"), (key if rank is None else rank).alias("rank"), F.coalesce(F.col(text), F.lit("")).alias("body"), F.struct(*rest, F.lit(True).alias("_")).alias("row")
    )


def rewritten(found: DataFrame, rewrite: Callable, results: str) -> DataFrame:
    """Apply ``rewrite`` (data, ranges) to each text; return the other columns with its results, which win over columns of their names."""
    names = [part.split()[0] for part in results.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat(batch.column("body"))
            ends, parts = ranges(batch.column("found"))
            for i, j in runs(bounds, 16 * PIECE):
                rows = [rewrite(data[bounds[k] : bounds[k + 1]], parts[:, ends[k] : ends[k + 1]]) for k in range(i, j)]
                made = pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], pa.schema([(n, pa.binary() if n == "kept" else pa.int64()) for n in names]))
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(i, j - i), *made.columns], ["row", *names])

    out = found.select("body", "found", "row").mapInArrow(run, f"row {found.schema['row'].dataType.simpleString()}, {results}")
    rest = [f"row.`{c}`" for c in found.schema["row"].dataType.names[:-1] if c not in names]
    return out.select(*rest, *names)
