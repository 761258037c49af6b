"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

Cuts fall between tokens, a word with the white space before it, or between any two
characters. Texts are cut in their bytes, where a place costs nothing to look up, but
lengths are told in characters. To convert between both, only the characters of several bytes are listed,
with the excess of bytes over characters up to each; between them, and so in plain
ASCII text throughout, a character's place and a byte's differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import SPACES, flat, runs, word_bounds

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: What `cuts` tells of each text.
NUMBERS = ("n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")


class Exceptions:
    """The characters of a buffer that take several bytes, to convert places in bytes and in characters."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, place: np.ndarray) -> np.ndarray:
        """How many characters lie before these places in bytes."""
        return place - self.excess[np.searchsorted(self.bytes, place)]

    def to_bytes(self, place: np.ndarray) -> np.ndarray:
        """Where in the bytes these characters begin."""
        return place + self.excess[np.searchsorted(self.characters, place)]


def cuts(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, unit: str = "token") -> np.ndarray:
    """For each text: its number of units, characters in prefix and middle, and the bytes in both.

    A column of ``draws`` has two numbers for a text; each chooses one of the
    places before, between and after its units.
    """
    index, low, high = Exceptions(data), bounds[:-1], bounds[1:]
    begin = index.to_characters(low)
    if unit == "character":
        n = index.to_characters(high) - begin
        places = index.to_bytes(begin + np.sort(draws % (n + 1), axis=0))
    else:
        starts, ends = word_bounds(data, bounds)
        first = np.searchsorted(starts, bounds)
        words, trailing = np.diff(first), high > low
        trailing[trailing] = SPACES[data[high[trailing] - 1]]
        n = words + trailing
        chosen = np.sort(draws % (n + 1), axis=0)
        last = np.append(ends, 0)[np.where((chosen > 0) & (chosen <= words), first[:-1] + chosen - 1, -1)]
        places = np.where(chosen == 0, low, np.where(chosen > words, high, last))
    left, right = index.to_characters(places)
    return np.stack([n, left - begin, right - left, places[0] - low, places[1] - places[0]])


def _with_cuts(docs: DataFrame, text: str, form: Column, draws: tuple[Column, Column], unit: str) -> DataFrame:
    """The documents as (row, form, and the numbers that `cuts` finds): the row holds all their columns."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat(batch.column("row").field(place))
            drawn = np.stack([batch.column(c).to_numpy() for c in ("one", "two")])
            for i, j in runs(bounds):
                found = cuts(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], drawn[:, i:j], unit)
                yield pa.RecordBatch.from_arrays([*(c.slice(i, j - i) for c in batch.columns[:2]), *map(pa.array, found)], ["row", "form", *NUMBERS])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns), F.lit(True).alias("_"))
    packed = docs.select(row.alias("row"), form.alias("form"), draws[0].alias("one"), draws[1].alias("two"))
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, form string, " + ", ".join(f"{c} long" for c in NUMBERS))


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80, unit: str = "token") -> DataFrame:
    """Add (n, form, prefix_chars, middle_chars, output) to each document.

    ``percent`` of the texts are cut at two places between their ``n`` units (token
    or character); of those, ``suffix_first`` percent come as suffix, prefix, middle
    (form spm), the others as prefix, suffix, middle (psm), each part behind its
    marker. The rest stay as they are (plain), and so do empty texts and those that
    contain a marker already; for them both lengths are null. Places and forms follow
    from ``seed`` and the document's number alone, so equal numbers choose alike; a
    null number counts as an empty one, a null text as an empty text. Input columns
    with a result's name are replaced.
    """
    number = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    h = [F.conv(F.substring(number, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = reduce(Column.__or__, (F.contains(whole, F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)))
    form = F.when((whole == "") | marked | (h[2] % 100 >= percent), "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    found = _with_cuts(docs, text, form, (h[0], h[1]), unit)

    whole = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    part = lambda start, length: F.substring(whole.cast("binary"), start + 1, length).cast("string")
    first, both = F.col("prefix_bytes").cast("int"), (F.col("prefix_bytes") + F.col("middle_bytes")).cast("int")
    prefix, middle, suffix = part(F.lit(0), first), part(first, both - first), part(both, F.octet_length(whole))
    output = F.when(F.col("form") == "plain", whole).when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).otherwise(
        F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    lengths = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")]
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("n", "form", "prefix_chars", "middle_chars", "output")]
    return found.select(*kept, "n", "form", *lengths, output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an example of this form was made from."""
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form, lengths and digests of an example for each of the folder's ``documents``, and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
