"""Best-fit packing of tokenised documents into sequences of a fixed length.

Spark sorts all pieces by length once, over as many tasks as there are, which
gives each piece its rank among those of its length. Lengths and gaps are whole
numbers up to the capacity, so a round can match all pieces of one length at
once: they go, in order of rank, to the sequences with the smallest gap that takes
them, those gaps shrink, and the round repeats until the length is placed. These
sweeps work on a count for each length and on runs of equal sequences, never on
rows, and take the same time for any number of documents. Spark then gives each
piece its sequence by length and rank.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.storage import stored

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 2


def tokenizer_bytes(path: str) -> bytes:
    """A tokenizer file, read where the job starts; tasks get its content."""
    with open(path, "rb") as file:
        return file.read()


@cache
def byte_level_encoding(content: bytes) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE file of the tokenizers library, several times as fast.

    Such files write each byte as a printable character: itself where it is
    one, else the next free one from 256 on. Merges must be in the order of ids.
    """
    file = json.loads(content)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): k for token, k in file["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def tokenizer_of(content: bytes) -> Tokenizer:
    """The same file's tokenizer in the tokenizers library."""
    return Tokenizer.from_buffer(content)


def token_ids(content: bytes, text: str) -> np.ndarray:
    """The ids that the tokenizers library gives this text."""
    try:
        return byte_level_encoding(content).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million white-space characters in a row are too many for the faster encoder
        return np.array(tokenizer_of(content).encode(text, add_special_tokens=False).ids)


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = 1024) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``: a row for each piece.

    Returns the columns but ``text``, with piece (from 0), start, length and
    ``ids`` (packed little-endian 32-bit numbers). Each document ends with id 2;
    a null text is empty and has that one id. Only the first piece of a long
    document may be shorter than the capacity. Input columns with a result's
    name are replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_bytes(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for k, body in enumerate(part.column("body").to_pylist()):
                    tokens = np.append(token_ids(content.value, body or ""), END).astype("<u4")
                    first = (len(tokens) - 1) % capacity + 1
                    for piece, end in enumerate(range(first, len(tokens) + 1, capacity)):
                        begin = max(0, end - capacity)
                        rows.append(k), pieces.append(piece), starts.append(begin), lengths.append(end - begin), ids.append(tokens[begin:end].tobytes())
                columns = [part.column("row").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["row", *RESULTS])

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text), F.lit(True).alias("_")).alias("row"), F.col(text).alias("body"))
    out = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, piece int, start long, length long, ids binary")
    return out.select(*(f"row.`{c}`" for c in docs.columns if c != text and c not in RESULTS), *RESULTS)


RESULTS = ("piece", "start", "length", "ids")


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all pieces, given how many there are of each length, longest first.

    Returns (length, first rank, past the last rank, first sequence, offset):
    pieces with these ranks go to consecutive sequences, at that offset.
    """
    out, sequences = [], 0
    gaps: list[int] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in open_runs:
                insort(gaps, gap)
            open_runs.setdefault(gap, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            k = bisect_left(gaps, length)
            if k == len(gaps):
                new = -(-(total - rank) // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                continue
            gap = gaps[k]
            first, count = open_runs[gap].pop()
            if not open_runs[gap]:
                del open_runs[gap], gaps[k]
            taken = min(count, total - rank)
            out.append((length, rank, rank + taken, first, capacity - gap))
            leave(gap, first + taken, count - taken)
            leave(gap - length, first, taken)
            rank += taken
    return out


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces in a sequence lie one after the other from offset 0. Equal lengths
    are told apart only by their place after sorting, so repeated rows do no
    harm. Input columns with a result's name are replaced.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces)  # finding the ranges and sorting into them read it once each
    row = F.struct(*(F.col(f"`{c}`") for c in pieces.columns), F.lit(True).alias("_"))
    tie = F.xxhash64(*(F.col(f"`{c}`") for c in pieces.columns))
    ordered = pieces.select(row.alias("row"), F.col("length").cast("long").alias("size"), tie.alias("tie")).repartitionByRange("size", "tie")
    ordered = stored(ordered.sortWithinPartitions("size").select("row", "size", F.monotonically_increasing_id().alias("at")))
    # a task holds a range of lengths: rows here are as many as lengths and tasks together
    part = F.shiftright("at", 33)
    held = ordered.groupBy("size", part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("first")).orderBy("part").collect()
    counts: dict[int, int] = {}
    ranks = []
    for x in held:
        ranks.append((x.size, x.part, counts.get(x.size, 0) - x.first))
        counts[x.size] = counts.get(x.size, 0) + x.n
    ranks = spark.createDataFrame(ranks, "size long, part long, move long")
    places = spark.createDataFrame(sweep(counts, capacity), "size long, low long, high long, first long, offset long")
    ranked = ordered.withColumn("part", part).join(F.broadcast(ranks), ["size", "part"]).withColumn("rank", F.col("at") + F.col("move"))
    placed = ranked.join(F.broadcast(places), (ranked["size"] == places["size"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    rest = [f"row.`{c}`" for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*rest, (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def packing_report(spark: SparkSession, folder: str, capacity: int = 1024) -> DataFrame:
    """Where each piece of the folder's ``documents`` lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
