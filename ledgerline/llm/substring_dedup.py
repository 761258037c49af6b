"""Removal of word passages that an earlier document has, by compacting a de Bruijn graph of the corpus.

In the graph, each word 13-gram is an edge between the 12-grams it starts and
ends with. Where a path does not branch, all its edges occur in the same
places, so one row stands for the path: the consecutive windows of one block.
Spark joins the paths by their anchor; where different paths share one (a
branch), they are opened into single edges. Each edge found again leads back
to its places in the texts. `windows.py` has the rounds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import word_bounds, word_symbols
from ledgerline.llm.windows import Search, keyed, marked, repeated_windows, rewritten

#: The rank of documents without a number: after all others.
LAST = (1 << 63) - 1


def remove_earlier_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 13) -> DataFrame:
    """Remove each word in a window of ``words`` words that a document with a smaller number has too.

    Words are runs of characters other than white space (space, tab to carriage
    return). Windows are judged on the input and never cross texts.

    Returns the columns but ``text``, with n_words, n_removed and ``kept``, the
    remaining words joined by one space, as UTF-8 bytes. A null or empty text
    has no words; rows with equal numbers do not remove each other's words;
    rows without a number come after all others; input columns with a result's
    name are replaced.
    """
    search = Search(word_symbols, words, core=min(4, words), group=1)

    def rewrite(data: np.ndarray, found: np.ndarray) -> tuple[bytes, int, int]:
        starts, ends = word_bounds(data)
        gone = marked(len(starts), found, words)
        out = np.append(data, np.uint8(32))
        out[ends] = 32
        edges = np.zeros(len(out) + 1, np.int8)
        edges[starts[~gone]] += 1
        edges[ends[~gone] + 1] -= 1
        return out[np.cumsum(edges[:-1], dtype=np.int8) > 0][:-1].tobytes(), len(starts), int(gone.sum())

    rank = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST))
    found = repeated_windows(keyed(docs, text, rank), search, F.col("least") < F.col("rank"))
    return rewritten(found, rewrite, "kept binary, n_words long, n_removed long")


def earlier_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder's ``documents``: words, words removed, and a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_earlier_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
