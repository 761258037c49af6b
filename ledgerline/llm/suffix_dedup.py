"""Removal of long byte strings that occur more than once, by prefix doubling on sampled positions.

A suffix array of the corpus would show every repeated string, and prefix
doubling builds one by ranking positions by ever longer prefixes. Here only the
question "does this 200-byte string start anywhere else?" matters, so rounds
stop at that length, and a position leaves as soon as its prefix is unique.
Ranks need no order either: equal strings get equal hashed names, which Spark
groups and joins. `windows.py` has the rounds: 64 bytes, then whole blocks of
positions, 193 bytes, and 200 bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import byte_symbols
from ledgerline.llm.windows import Search, keyed, marked, repeated_windows, rewritten


def remove_repeated_bytes(docs: DataFrame, text: str = "text", length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string which also starts elsewhere in the corpus.

    Every copy goes, the first included. Strings are judged on the input and
    never cross texts; overlapping copies in one text count.

    Returns the columns but ``text``, with n_bytes, n_removed, n_spans (removed
    runs) and the remaining bytes as ``kept``. With ``whole_characters``, a
    character goes if any of its bytes does, so that ``kept`` is valid UTF-8.
    A null or empty text gives zeros and no bytes; texts shorter than
    ``length`` stay as they are; a repeated row counts as another copy; input
    columns with a result's name are replaced.
    """
    search = Search(byte_symbols, length, core=min(64, length // 2), group=8)

    def rewrite(data: np.ndarray, found: np.ndarray) -> tuple[bytes, int, int, int]:
        gone = marked(len(data), found, length)
        if whole_characters and len(data):
            begins = np.flatnonzero((data & 0xC0) != 0x80)
            sizes = np.diff(np.append(begins, len(data)))
            gone = np.repeat(np.add.reduceat(gone, begins, dtype=np.int64) > 0, sizes)
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
        return data[~gone].tobytes(), len(data), int(gone.sum()), spans

    found = repeated_windows(keyed(docs, text), search, F.col("n") > 1)
    return rewritten(found, rewrite, "kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder's ``documents``: bytes, bytes removed, removed runs, and a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
