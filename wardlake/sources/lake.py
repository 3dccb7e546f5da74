"""Lake storage on plain Parquet: immutable bronze landings and versioned
tables.

A versioned table is a folder of ``v=<n>`` sub-folders.  A new version is
written next to the current one and becomes current once Spark's commit
marker (``_SUCCESS``) is present, so readers never see a half-written table
and a failed write leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


class VersionedTable:
    """Parquet table with committed versions ``v=1, v=2, ...``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = version if version is not None else self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and return its number."""
        existing = [int(n[2:]) for n in list_dirs(self.spark, self.path) if n.startswith("v=")]
        version = (max(existing) if existing else 0) + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/v={version}")
        return version


def append_log(spark: SparkSession, path: str, record: dict) -> None:
    """Append one JSON record (a job or status log row) to a text log."""
    spark.createDataFrame([(json.dumps(record, default=str),)], "record string").write.mode("append").text(path)


def overwrite_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table at ``path`` (replacing it) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class Catalog:
    """Table registry: an append-only commit log of (layer, table, version,
    path, rows); the current entry of a table is its highest version."""

    def __init__(self, spark: SparkSession, lake_dir: str):
        self.spark = spark
        self.path = f"{lake_dir}/_catalog"

    def register(self, layer: str, table: str, version: int, path: str, rows: int,
                 source_batch: str | None = None) -> None:
        self.spark.createDataFrame(
            [(layer, table, version, path, rows, source_batch,
              dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            "layer string, table_name string, version int, path string, row_count bigint, "
            "source_batch string, committed_at timestamp_ntz").write.mode("append").parquet(self.path)

    def current(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame(
                [], "layer string, table_name string, version int, path string, row_count bigint, "
                    "source_batch string, committed_at timestamp_ntz")
        log = self.spark.read.parquet(self.path)
        best = F.max(F.struct("version", "path", "row_count", "source_batch", "committed_at")).alias("c")
        return log.groupBy("layer", "table_name").agg(best).select("layer", "table_name", "c.*")


def commit_table(spark: SparkSession, catalog: Catalog, lake_dir: str, layer: str, table: str,
                 df: DataFrame, source_batch: str | None = None) -> tuple[int, int]:
    store = VersionedTable(spark, f"{lake_dir}/{layer}/{table}")
    version = store.commit(df)
    rows = store.read(version).count()
    catalog.register(layer, table, version, f"{store.path}/v={version}", rows, source_batch)
    return version, rows


def archive_rows(spark: SparkSession, report: DataFrame, path: str, kind: str) -> None:
    """Append a report as archive rows (kind, generated time, metrics JSON)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    report.select(F.lit(kind).alias("kind"), F.lit(now).cast("timestamp_ntz").alias("generated_at"),
                  F.to_json(F.struct(*report.columns)).alias("metrics")).write.mode("append").parquet(path)


def merge_by_keys(stored: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose keys the batch does not carry, plus the batch."""
    if stored is None:
        return batch
    return stored.join(batch.select(*keys).distinct(), keys, "left_anti").unionByName(batch)
