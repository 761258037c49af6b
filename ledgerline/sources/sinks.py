"""Writing built tables.

Parquet files cannot be merged in place, and a table cannot be overwritten
while it is being read. A ``TableStore`` therefore writes each new state of a
table to a fresh version folder and commits it by writing a small marker with
the run's metadata; readers take the latest committed version. A run that
stops before its marker leaves an uncommitted folder that readers ignore, so
every step is restartable and re-running it is harmless.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.joins import FEW_KEYS

MARKER = "_ledger.json"
#: Hashed ids are most of a stored table's bytes; this codec halves their hexadecimal text, which Spark's default leaves as it is.
CODEC = "zstd"
#: Part number of rows that never change again.
SETTLED = -1
#: A part's rows are dealt over up to so many tasks, each of which writes a file of it.
SLOTS = 8
#: Up to so many tasks, Spark shuffles rows without sorting them first, which would spill large inputs to disk.
UNSORTED = 200
_VERSION = re.compile(r"^v(\d{6})$")


def publish_view(df: DataFrame, name: str) -> None:
    """Publish a query under a name without materialising it."""
    df.createOrReplaceTempView(name)


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose keys appear in ``batch`` and add new keys.

    Nothing is deleted. The anti join shuffles both sides on the keys once;
    rows of the batch pass through unchanged.
    """
    if target is None:
        return batch
    kept = target.join(batch.select(*keys).distinct(), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(batch)


class TableStore:
    """A table kept as numbered, committed version folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._jvm = jvm

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _versions(self) -> list[int]:
        p, fs = self._fs(self.root)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                out.append(int(m.group(1)))
        return sorted(out)

    def _read_text(self, path: str) -> str | None:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        buf = self._jvm.java.io.ByteArrayOutputStream()
        self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 65536, True)
        return buf.toString("UTF-8")

    def _write_text(self, path: str, text: str) -> None:
        p, fs = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def latest(self) -> tuple[int, dict] | None:
        """Number and metadata of the newest committed version."""
        for n in reversed(self._versions()):
            text = self._read_text(f"{self.root}/v{n:06d}/{MARKER}")
            if text is not None:
                return n, json.loads(text)
        return None

    def read(self) -> DataFrame | None:
        found = self.latest()
        return None if found is None else self.read_version(found[0])

    def read_version(self, n: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v{n:06d}")

    def meta(self, n: int | None = None) -> dict:
        """Metadata of the newest committed version, or of version ``n``; empty if there is none."""
        found = self.latest() if n is None else (n, json.loads(self._read_text(f"{self.root}/v{n:06d}/{MARKER}") or "{}"))
        return {} if found is None else found[1]

    def next_number(self) -> int:
        """Number for a new version; never reuses a folder, committed or not."""
        versions = self._versions()
        return (versions[-1] + 1) if versions else 1

    def folders(self, n: int) -> list[str]:
        """Names of the folders inside version ``n``."""
        p, fs = self._fs(f"{self.root}/v{n:06d}")
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def mark(self, n: int, meta: dict) -> None:
        """Commit version ``n`` once its data is fully written."""
        self._write_text(f"{self.root}/v{n:06d}/{MARKER}", json.dumps(meta, default=str))

    def commit(self, df: DataFrame, meta: dict) -> int:
        """Write ``df`` as a new version and mark it committed with ``meta``."""
        n = self.write(df)
        self.mark(n, meta)
        return n

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as a new version that is not yet committed."""
        n = self.next_number()
        df.write.option("compression", CODEC).mode("errorifexists").parquet(f"{self.root}/v{n:06d}")
        return n


class AppendStore:
    """An append-only table: each commit writes only its new rows as one more part.

    The latest marker lists every committed part, so readers see exactly
    the committed rows, and a part written without its marker is ignored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.parts = TableStore(spark, root)
        self.spark = spark

    def meta(self) -> dict:
        return self.parts.meta()

    def read(self) -> DataFrame | None:
        latest = self.parts.latest()
        if latest is None:
            return None
        paths = [f"{self.parts.root}/v{n:06d}" for n in latest[1]["parts"]]
        return self.spark.read.parquet(*paths)

    def append(self, df: DataFrame, meta: dict) -> int:
        parts = list(self.meta().get("parts", []))
        n = self.parts.next_number()
        df.write.mode("errorifexists").parquet(f"{self.parts.root}/v{n:06d}")
        self.parts.mark(n, {**meta, "parts": parts + [n]})
        return n


class MergeStore:
    """A table that takes in changes at the cost of the new rows alone.

    Each commit appends its rows; ``merge`` turns appended rows into the table's, and
    may be given merged and newer rows together. Readers merge what was appended. Once
    that outnumbers the rows merged before, a commit merges everything into one part:
    reading then costs at most twice the table, and all merging a few times its size.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]):
        self.versions = TableStore(spark, root)
        self.spark = spark
        self.merge = merge

    def meta(self) -> dict:
        return self.versions.meta()

    def _rows(self, parts: Sequence[int]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.versions.root}/v{n:06d}" for n in parts))

    def rows(self) -> DataFrame | None:
        """Merged and appended rows as they are stored; None before the first commit."""
        meta = self.meta()
        return self._rows(meta["parts"]) if meta else None

    def read(self) -> DataFrame | None:
        """The table; None before the first commit."""
        rows = self.rows()
        return rows if rows is None or not self.meta()["appended"] else self.merge(rows)

    def add(self, rows: DataFrame, meta: dict) -> int:
        """Take in ``rows`` and commit them with ``meta``."""
        old = self.meta()
        n = self.versions.write(rows if old else self.merge(rows))
        parts, merged, appended = [*old.get("parts", []), n], old.get("merged", 0), old.get("appended", 0)
        count = self._rows([n]).count()
        if not old:
            merged = count
        elif appended + count <= merged:
            appended += count
        else:
            n = self.versions.write(self.merge(self._rows(parts)))
            parts, merged, appended = [n], self._rows([n]).count(), 0
        self.versions.mark(n, {**meta, "parts": parts, "merged": merged, "appended": appended})
        return n


class PartStore:
    """A table kept in parts by a hash of its key, so that a change rewrites only the parts it touches.

    Each commit is a new version folder with the full content of the touched
    parts; the marker tells in which version every part now lies. Rows that will
    never change again can be settled: they are written once, apart from the
    others, and no later commit reads or writes them. A few changed rows can be
    added beside the parts, which then stay as they are: readers take the added
    rows in place of those with the same keys.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, part_rows: int = 1_000_000):
        self.spark = spark
        self.key = key
        self.part_rows = part_rows
        self.versions = TableStore(spark, root)

    def meta(self) -> dict:
        return self.versions.meta()

    def version(self) -> int:
        found = self.versions.latest()
        return 0 if found is None else found[0]

    def touched(self, rows: DataFrame) -> list[int] | None:
        """Numbers of the parts that these rows' keys belong to; None before the first commit."""
        count = self.meta().get("part_count")
        if count is None:
            return None
        return [r[0] for r in rows.select(self._part(count)).distinct().collect()]

    def _part(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")

    def count(self, expected: int = 0) -> int:
        """Number of parts; until the table has parts it follows from the ``expected`` rows."""
        return self.meta().get("part_count") or expected // self.part_rows + 1

    def deal(self, rows: DataFrame, count: int) -> DataFrame:
        """Shuffle rows by ``_slot``, a number that follows from the key, so that `write` needs no shuffle for ``count`` parts."""
        slots = count * min(SLOTS, max(1, UNSORTED // count))
        rows = rows.withColumn("_slot", self._part(slots))
        return rows.repartitionById(slots, F.col("_slot")) if count > 1 else rows.repartition("_slot")

    @staticmethod
    def _numbers(meta: dict) -> list[int]:
        """Numbers of the parts that have rows, added ones included."""
        return sorted({int(k) for k in (*meta.get("parts", {}), *meta.get("added", {}))})

    def _files(self, meta: dict, held: dict, parts: list[int], settled: Sequence[int] = ()) -> DataFrame:
        """Rows as they are stored in the versions that ``held`` names for these parts, and settled ones."""
        schema = T.StructType.fromJson(meta["schema"])
        paths = [f"v{held[str(k)]:06d}/part={k}" for k in parts if str(k) in held] + [f"v{n:06d}/part={SETTLED}" for n in settled]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.versions.root}/{path}" for path in paths))

    def _read(self, meta: dict, parts: list[int], settled: list[int]) -> DataFrame:
        held = meta.get("added", {})
        if not any(str(k) in held for k in parts):
            return self._files(meta, meta["parts"], parts, settled)
        added = self._files(meta, held, parts)
        kept = self._files(meta, meta["parts"], parts).join(F.broadcast(added.select(self.key)), self.key, "left_anti").select(*added.columns)
        return kept.unionByName(self._files(meta, held, parts, settled))

    def read(self, parts: list[int] | None = None, settled: bool = True) -> DataFrame | None:
        """The table, or these parts of it; None before the first commit."""
        meta = self.meta()
        if not meta:
            return None
        return self._read(meta, self._numbers(meta) if parts is None else parts, meta["settled"] if settled else [])

    def read_pending(self, meta: dict) -> DataFrame:
        """The table as a `write` leaves it that is not yet committed."""
        return self._read(meta, self._numbers(meta), meta["settled"])

    def moved(self, since: int) -> list[int]:
        """Parts rewritten or added to after version ``since``."""
        meta = self.meta()
        return sorted({int(k) for held in (meta["parts"], meta.get("added", {})) for k, n in held.items() if n > since})

    def changes(self, since: int) -> tuple[DataFrame | None, DataFrame]:
        """Rows of the parts changed after version ``since``: as they were then, and as they are now.

        What is settled since counts as new. Rows that stayed the same are in both,
        but where rows were only added to the parts, no others are read back.
        """
        before, now = self.versions.meta(since) if since else {}, self.meta()
        moved, settled = self.moved(since), [n for n in now["settled"] if n > since]
        if before and before["parts"] == now["parts"]:
            held = now.get("added", {})
            keys = F.broadcast(self._files(now, held, moved).select(self.key))
            old = self._read(before, moved, [])
            return old.join(keys, self.key, "left_semi").select(*old.columns), self._files(now, held, moved, settled)
        gone = [k for k in self._numbers(before) if k not in self._numbers(now)]
        return self._read(before, moved + gone, []) if before else None, self._read(now, moved, settled)

    def has_room(self, rows: int) -> bool:
        """Whether so many rows can be added: with those added before, their keys must fit in each task."""
        meta = self.meta()
        return bool(meta) and meta.get("added_rows", 0) + rows <= FEW_KEYS

    def add(self, rows: DataFrame, keys: DataFrame, count: int, meta: dict, settled: Column | None = None) -> int:
        """Commit ``rows`` in place of all that have these ``keys``, writing only them and those added before.

        ``count`` is their number at most, for which the table must have room.
        """
        old = self.meta()
        if old.get("added"):
            earlier = self._files(old, old["added"], self._numbers(old))
            rows = rows.unionByName(earlier.join(F.broadcast(keys), self.key, "left_anti").select(*rows.columns))
        n, own = self.write(rows, [], settled)
        written = {k: v for k, v in own["parts"].items() if v == n}
        own |= {"parts": old["parts"], "added": written, "added_rows": old.get("added_rows", 0) + count}
        self.versions.mark(n, meta | own)
        return n

    def write(self, rows: DataFrame, touched: list[int] | None, settled: Column | None = None, expected: int = 0, part_count: int | None = None,
              dealt: bool = False) -> tuple[int, dict]:
        """Write the touched parts' full content (all parts for None) as a version that is not yet committed.

        Returns its number and the metadata to `mark` it with. Until the table
        has parts, their number follows from the ``expected`` rows, unless given.
        Rows are shuffled by part first, unless they come from `deal`.
        """
        meta = self.meta()
        count = part_count or self.count(expected)
        n = self.versions.next_number()
        part = self._part(count) if settled is None else F.when(settled, SETTLED).otherwise(self._part(count))
        parted = rows.withColumn("part", part)
        if count > 1 and not dealt:
            parted = parted.hint("rebalance", "part")  # else each task would write a file for every part
        parted.write.option("compression", CODEC).partitionBy("part").mode("errorifexists").parquet(f"{self.versions.root}/v{n:06d}")
        written = {int(name.removeprefix("part=")) for name in self.versions.folders(n) if name.startswith("part=")}
        kept = {} if touched is None else {k: v for k, v in meta.get("parts", {}).items() if int(k) not in touched}
        parts = kept | {str(k): n for k in sorted(written - {SETTLED})}
        old = [] if touched is None else meta.get("settled", [])
        added = {} if touched is None else {k: v for k, v in meta.get("added", {}).items() if int(k) not in touched}
        return n, {"schema": rows.schema.jsonValue(), "part_count": count, "parts": parts, "settled": old + [n] * (SETTLED in written),
                   "added": added, "added_rows": meta.get("added_rows", 0) if added else 0}

    def commit(self, rows: DataFrame, touched: list[int] | None, meta: dict, **how) -> int:
        """Write the touched parts and commit them with ``meta``."""
        n, own = self.write(rows, touched, **how)
        self.versions.mark(n, meta | own)
        return n
