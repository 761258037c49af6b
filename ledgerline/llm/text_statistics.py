"""Counts over whole texts that tell prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import Names, flat, word_bounds, word_names

#: Characters that are common in markup, tables and code, and rare in prose.
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def statistics(data: np.ndarray, window: int = 5) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, and words in repeated ``window``-word runs."""
    starts, ends = word_bounds(data)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    lines = [line for line in data.tobytes().split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(starts) > window:
        words = word_names(data, starts, ends)
        windows = np.concatenate([Names(words[at : at + (1 << 19) + window - 1]).every(window) for at in range(0, len(words) - window + 1, 1 << 19)])
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        if same.any():
            edges = np.zeros(len(words) + 1, np.int64)
            again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            edges[again] += 1
            edges[again + window] -= 1
            repeated = int(np.count_nonzero(np.cumsum(edges[:-1])))
    return len(starts), int((characters[ends] - characters[starts]).sum()), int(SYMBOLS[data].sum()), len(lines) - len(set(lines)), repeated


def with_statistics(docs: DataFrame, text: str) -> DataFrame:
    """The documents as (row, and a column for each of STATISTICS): the row holds all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat(batch.column("body"))
            made = np.array([statistics(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(x) for x in made.T.copy())], ["row", *STATISTICS])

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns), F.lit(True).alias("_")).alias("row"), F.col(text).alias("body"))
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in STATISTICS))
