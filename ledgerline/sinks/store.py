"""Stored tables on plain Parquet: append files, or publish a new full snapshot.

A stored table is a folder of numbered snapshots ``v=1``, ``v=2``, ... Readers
take the newest snapshot that finished writing (it has Spark's ``_SUCCESS``
marker). An append adds files to the newest snapshot through Spark's job
committer; a replace (upsert, merge) writes the next snapshot beside the old one.
Nothing is ever deleted, so a failed or lost job leaves the previous snapshot
readable, and a replace may read the current snapshot while writing the next one.
A table can start from an existing Parquet dataset (``base``): until the first
replace, reads return the base plus rows appended since, so a load does not
have to copy a large table first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


class StoredTable:
    """One stored table: its folder, declared schema and optional base dataset."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, base: str | None = None,
                 name: str | None = None):
        self.spark = spark
        self.name = name
        self.path = path.rstrip("/")
        self.schema = schema
        self.base = base

    def _shaped(self, rows: DataFrame) -> DataFrame:
        """Rows on the table's schema; columns they lack are NULL."""
        return rows.select(*[(rows[f.name] if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in self.schema.fields])

    def snapshots(self) -> list[int]:
        if not exists(self.spark, self.path):
            return []
        fs, jpath = _fs(self.spark, self.path)
        found = []
        for status in fs.listStatus(jpath):
            match = SNAPSHOT.match(status.getPath().getName())
            if status.isDirectory() and match and exists(self.spark, f"{status.getPath()}/_SUCCESS"):
                found.append(int(match.group(1)))
        return sorted(found)

    def _snapshot_path(self, number: int) -> str:
        return f"{self.path}/v={number}"

    def read(self) -> DataFrame:
        """The current rows: the newest snapshot, or the base plus appended rows."""
        found = self.snapshots()
        reader = self.spark.read.schema(self.schema)
        if found and found[-1] > 0:
            return reader.parquet(self._snapshot_path(found[-1]))
        parts = []
        if self.base is not None:
            parts.append(self._shaped(self.spark.read.parquet(self.base)))
        if found:
            parts.append(reader.parquet(self._snapshot_path(0)))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame) -> None:
        """Adds rows to the current snapshot (no existing file is touched)."""
        found = self.snapshots()
        target = self._snapshot_path(found[-1] if found else 0)
        self._shaped(rows).write.mode("append").option("compression", "zstd").parquet(target)

    def replace(self, rows: DataFrame) -> None:
        """Publishes ``rows`` as the next snapshot; the current one stays on disk."""
        found = self.snapshots()
        number = (found[-1] if found else 0) + 1
        self._shaped(rows).write.mode("errorifexists").option("compression", "zstd").parquet(self._snapshot_path(number))


GENERATION = re.compile(r"^g=(\d+)$")
SHARD = re.compile(r"^shard=(-?\d+)$")


class ShardedTable:
    """A stored table split into shards that are republished one by one.

    Each write is a new generation folder ``g=<n>`` holding only the shards it
    replaces (``shard=<s>``). A shard's current rows are those of the newest
    generation that holds it, so a micro-batch that touches a few shards rewrites
    only those, and nothing is deleted. Readers can ask for some shards only.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def layout(self) -> dict[int, int]:
        """Shard -> newest finished generation holding it."""
        if not exists(self.spark, self.path):
            return {}
        fs, jpath = _fs(self.spark, self.path)
        current: dict[int, int] = {}
        for gen_status in fs.listStatus(jpath):
            gen = GENERATION.match(gen_status.getPath().getName())
            if not (gen_status.isDirectory() and gen and exists(self.spark, f"{gen_status.getPath()}/_SUCCESS")):
                continue
            for shard_status in fs.listStatus(gen_status.getPath()):
                shard = SHARD.match(shard_status.getPath().getName())
                if shard_status.isDirectory() and shard:
                    s, g = int(shard.group(1)), int(gen.group(1))
                    current[s] = max(current.get(s, -1), g)
        return current

    def read(self, shards: list[int] | None = None) -> DataFrame:
        current = self.layout()
        wanted = current.keys() if shards is None else [s for s in shards if s in current]
        paths = [f"{self.path}/g={current[s]}/shard={s}" for s in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, shard: Column, touched: list[int]) -> None:
        """Publishes new rows for the ``touched`` shards (rows must lie in them)."""
        current = self.layout()
        gens = [g for g in current.values()]
        number = (max(gens) if gens else 0) + 1
        target = f"{self.path}/g={number}"
        shaped = rows.select(*[(rows[f.name] if f.name in rows.columns else F.lit(None)).cast(f.dataType)
                               .alias(f.name) for f in self.schema.fields], shard.cast("int").alias("shard"))
        # Few files per shard, but a large shard is split over several tasks.
        (shaped.hint("rebalance", "shard").write.mode("errorifexists").option("compression", "zstd")
         .partitionBy("shard").parquet(target))
        fs, _ = _fs(self.spark, target)
        jvm = self.spark.sparkContext._jvm
        for s in touched:
            folder = f"{target}/shard={s}"
            if not exists(self.spark, folder):
                # A shard left with no rows still needs a folder so older generations stop counting.
                fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
