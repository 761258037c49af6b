"""Change histories (type 2 slowly changing dimensions).

A history holds one row per key and version with a half-open validity
interval ``[valid_from, valid_to)``; ``valid_to`` is null while the version
is open. Loads are applied in ``loaded_at`` order:

* timestamp strategy: a row opens a version when its change column is not
  null and strictly later than the open version's (or the key is new);
* check strategy: a row opens a version, at its load time, when any compared
  column differs null-safely from the open version (or the key is new).

Applying loads one by one is a fold, but it has a closed form. Under the
timestamp strategy the open version always carries the running maximum of
the change column, and under the check strategy the open version always
equals the previous row of the key in its compared columns. So one window per
key, ordered by load, finds every opening row of any number of loads at once,
and the result equals applying those loads one at a time.

Rows of one key within one load are identical copies. A copy never opens a
version, so it does no harm to the result, only to the task that a row delivered
millions of times would fill. Each key and load is therefore first reduced to one
row, combined map-side. That costs two sorts and a shuffle of all rows; a caller
that knows which keys come so often (`often_delivered`) has only those reduced.
Deduplicating on the key and load (rather than on whole rows) lets columns a
caller never uses be pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.schemas import SOURCES, SourceSpec

#: Keys are counted in so many groups by their hash; a group with more rows than this has its copies removed first.
KEY_GROUPS = 65_536
OFTEN_ROWS = 1_000_000


def key_group(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).cast("int")


def often_delivered(batch: DataFrame, source: str, rows: int = OFTEN_ROWS) -> tuple[object, int, list[int]]:
    """The last load in ``batch``, its number of rows, and the groups of keys with more than ``rows``, from one small aggregate."""
    groups = batch.groupBy(key_group(SOURCES[source].key).alias("group")).agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last"))
    often = F.collect_list(F.when(F.col("n") > rows, F.col("group")))
    return tuple(groups.agg(F.max("last"), F.coalesce(F.sum("n"), F.lit(0)), often).first())


def _without_copies(rows: DataFrame, key: str, often: Sequence[int] | None) -> DataFrame:
    """One row per key and load, at least in the groups of keys that are delivered ``often`` (None: in all)."""
    if often is None:
        return rows.dropDuplicates([key, "loaded_at"])
    if not often:
        return rows
    among = key_group(key).isin(*often)
    return rows.where(~among).unionByName(rows.where(among).dropDuplicates([key, "loaded_at"]))


def _ordered_rows(history: DataFrame | None, batch: DataFrame, spec: SourceSpec, often: Sequence[int] | None = None,
                  deal: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, Window]:
    """Open versions of ``history`` followed by the batch rows, per key."""
    cols = spec.schema.fieldNames()
    rows = _without_copies(batch.select(*cols).where(F.col(spec.key).isNotNull()), spec.key, often).withColumns(
        {"valid_from": F.lit(None).cast("timestamp_ntz"), "_state": F.lit(0)}
    )
    if history is not None:
        state = history.where(F.col("valid_to").isNull()).select(*cols, "valid_from").withColumn("_state", F.lit(1))
        rows = state.unionByName(rows)
    by = [spec.key]
    if deal is not None:
        rows, by = deal(rows), ["_slot", spec.key]
    return rows, Window.partitionBy(*by).orderBy(F.col("_state").desc(), F.col("loaded_at"))


def _differs(cols: tuple[str, ...], w: Window) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return cond


def _opening_flags(rows: DataFrame, w: Window, spec: SourceSpec) -> DataFrame:
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_first = F.count(F.lit(1)).over(before) == 0
    if spec.strategy == "timestamp":
        change = F.col(spec.change_col)
        prev_max = F.max(change).over(before)
        opens = change.isNotNull() & (prev_max.isNull() | (change > prev_max))
        start = change.cast("timestamp_ntz")
    else:
        opens = is_first | _differs(spec.check_cols, w)
        start = F.col("loaded_at")
    return rows.withColumns(
        {
            "_opens": (F.col("_state") == 0) & opens,
            "valid_from": F.when(F.col("_state") == 1, F.col("valid_from")).otherwise(start),
        }
    )


def apply_loads(history: DataFrame | None, batch: DataFrame, source: str, often: Sequence[int] | None = None,
                deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The history after applying every load in ``batch``, in ``loaded_at`` order.

    ``history`` is the history as it stood before these loads (None for the
    first run); ``batch`` holds only loads later than those already applied.
    Closed versions pass through without a shuffle. With the groups of keys that
    come ``often`` only those have their copies removed first. ``deal`` shuffles the
    rows by a column ``_slot`` that follows from the key; the result stays so dealt.
    """
    spec = SOURCES[source]
    rows, w = _ordered_rows(history, batch, spec, often, deal)
    flagged = _opening_flags(rows, w, spec)
    versions = flagged.where((F.col("_state") == 1) | F.col("_opens"))
    rebuilt = versions.withColumn("valid_to", F.lead("valid_from").over(w)).drop("_state", "_opens")
    cols = spec.schema.fieldNames() + ["valid_from", "valid_to"]
    rebuilt = rebuilt.select(*cols)
    if history is None:
        return rebuilt
    return history.where(F.col("valid_to").isNotNull()).select(*cols).unionByName(rebuilt)


def build_history(batch: DataFrame, source: str) -> DataFrame:
    """History of a source from all of its loads."""
    return apply_loads(None, batch, source)


def ignored_edits(batch: DataFrame, source: str) -> DataFrame:
    """Rows that differ from their key's open version yet open no version.

    Only meaningful for the timestamp strategy: the row's change column is
    null, equal or earlier. Returns one row per key and load (copies once)
    with the source name and ``loaded_at``.
    """
    spec = SOURCES[source]
    rows, w = _ordered_rows(None, batch, spec)
    flagged = _opening_flags(rows, w, spec)
    compared = [c for c in spec.schema.fieldNames() if c != "loaded_at"]
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    open_version = F.last(F.when(F.col("_opens"), F.struct(*compared)), ignorenulls=True).over(before)
    with_open = flagged.withColumn("_open", open_version)
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_open.{c}"))
    return (
        with_open.where(F.col("_open").isNotNull() & ~F.col("_opens") & differs)
        .select(F.lit(source).alias("source"), spec.key, "loaded_at")
        .distinct()
    )


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions: one per key."""
    return history.where(F.col("valid_to").isNull())


def valid_at(history: DataFrame, at) -> DataFrame:
    """Versions valid at a moment: ``valid_from <= at < valid_to``, open ones unbounded."""
    t = at if isinstance(at, Column) else F.lit(str(at)).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


# End of validity written for open versions in dimensions.
OPEN_END = "9999-12-31 00:00:00"


def with_validity(history: DataFrame) -> DataFrame:
    """Flag the open version and give it the far-future end."""
    return history.withColumns(
        {
            "is_current": F.col("valid_to").isNull(),
            "valid_to": F.coalesce(F.col("valid_to"), F.lit(OPEN_END).cast("timestamp_ntz")),
        }
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of each key that is greatest along ``order`` (a max_by aggregate)."""
    cols = df.columns
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_top"))
    return agg.select(*[F.col(f"_top.{c}").alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of each key that is least along ``order`` (a min_by aggregate)."""
    cols = df.columns
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_top"))
    return agg.select(*[F.col(f"_top.{c}").alias(c) for c in cols])
