"""Time-zone conversions for zoneless timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_gmt(col: Column | str, source_tz: str = "UTC") -> Column:
    """Read a zoneless time as wall time in ``source_tz`` and show it in GMT."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.lit(source_tz), F.lit("GMT"), c)


def to_local(col: Column | str, local_tz: str = "UTC", from_tz: str = "UTC") -> Column:
    """Move a zoneless time from ``from_tz`` wall time to ``local_tz`` wall time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.lit(from_tz), F.lit(local_tz), c)
