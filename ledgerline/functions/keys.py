"""Hashed surrogate keys.

A natural key is cast to text, a null becomes a fixed marker, multi-part keys
are joined with ``-`` and the result is hashed with MD5 (32 lower-case hex
characters). Timestamps are written with microseconds so a version key is the
same on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands in for a null key part before hashing (any fixed value works; this one is ours).
NULL_MARKER = "_null_key_part_"
# Text form of timestamps inside version keys.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def key_text(col: Column | str) -> Column:
    """A key part as text; timestamps get a fixed microsecond format."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def _part(col: Column | str, is_timestamp: bool) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    text = F.date_format(c, TIMESTAMP_TEXT) if is_timestamp else c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def surrogate_key(*cols: Column | str, timestamps: tuple[int, ...] = ()) -> Column:
    """MD5 of the key parts as text, joined by ``-``.

    ``timestamps`` lists the positions of parts that are timestamps and must
    be written in the fixed microsecond format.
    """
    parts = [_part(c, i in timestamps) for i, c in enumerate(cols)]
    return F.md5(F.concat_ws("-", *parts))


def version_key(key: Column | str, valid_from: Column | str = "valid_from") -> Column:
    """Key of one version: the natural key and the version start, hashed together."""
    return surrogate_key(key, valid_from, timestamps=(1,))


def is_timestamp(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))


def fingerprint(*columns: str) -> Column:
    """A 64-bit hash of a row's values, never null. Nulls are hashed by their place, as the hash alone passes over them."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
