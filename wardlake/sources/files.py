"""File sources and curated-table formats: CSV raw tables, loading every
available table, format-aware curated reads and writes, and the warehouse-
first source preference."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import decrypt_text
from wardlake.sources.lake import path_exists
from wardlake.sources.partitioned import PartitionedTable, hash_part
from wardlake.sources.tables import CLINICAL_SCHEMAS, CLINICAL_TABLES, TABLE_KEYS, read_table, table_path

CURATED_FORMATS = ("parquet", "delta", "iceberg")


def read_csv_table(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """A raw clinical table from ``<csv_dir>/<name>.csv``.

    Headers arrive in title case (``Patient_ID``, ``Length_of_Stay``); they
    are lower-cased to the table's column names.  Every declared column is
    cast with ``try_cast``, so a malformed value (a date written ``n/a``)
    becomes null instead of failing the read; undeclared columns are kept as
    text.  Unknown table names are an error.
    """
    if name not in CLINICAL_SCHEMAS:
        raise ValueError(f"unsupported table: {name}")
    raw = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
           .option("lineSep", "\n").option("escape", '"').csv(f"{csv_dir.rstrip('/')}/{name}.csv"))
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    declared = {f.name: f.dataType for f in CLINICAL_SCHEMAS[name].fields}
    cols = []
    for c in raw.columns:
        dtype = declared.get(c)
        if dtype is None or dtype.simpleString() == "string":
            cols.append(F.col(c))
        elif dtype.simpleString() == "boolean":
            v = F.lower(F.trim(F.col(c)))
            cols.append(F.when(v.isin("true", "1"), True).when(v.isin("false", "0"), False).alias(c))
        else:
            cols.append(F.col(c).try_cast(dtype).alias(c))
    missing = [F.lit(None).cast(t).alias(n) for n, t in declared.items() if n not in raw.columns]
    return raw.select(*cols, *missing)


def load_available(spark: SparkSession, data_dir: str, tables=tuple(CLINICAL_TABLES),
                   fmt: str = "parquet") -> dict[str, DataFrame]:
    """Every table of ``tables`` whose file exists in ``data_dir``."""
    out = {}
    for name in tables:
        if fmt == "csv":
            if path_exists(spark, f"{data_dir.rstrip('/')}/{name}.csv"):
                out[name] = read_csv_table(spark, data_dir, name)
        elif path_exists(spark, table_path(data_dir, name)):
            out[name] = read_table(spark, data_dir, name)
    return out


def csv_directory_report(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load every known CSV file of a directory and count, per table, its rows,
    its columns and the characters of its text columns."""
    report = []
    for name, table in load_available(spark, csv_dir, fmt="csv").items():
        texts = [F.coalesce(F.sum(F.length(f.name)), F.lit(0)) for f in table.schema if f.dataType.typeName() == "string"]
        report.append(table.agg(F.count("*").alias("rows_loaded"), sum(texts, F.lit(0)).cast("long").alias("text_length")).select(
            F.lit(name).alias("table_name"), "rows_loaded", F.lit(len(table.columns)).alias("columns_loaded"), "text_length"))
    if not report:
        return spark.createDataFrame([], "table_name string, rows_loaded long, columns_loaded int, text_length long")
    return functools.reduce(DataFrame.unionAll, report)


def write_curated(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> None:
    """Write a curated table in ``fmt``; partitions are overwritten
    dynamically, so a partitioned overwrite replaces only the partitions the
    frame carries.  Delta and Iceberg need their libraries on the cluster."""
    if fmt not in CURATED_FORMATS:
        raise ValueError(f"unsupported format: {fmt}")
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_curated(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt not in CURATED_FORMATS:
        raise ValueError(f"unsupported format: {fmt}")
    return spark.read.format(fmt).load(path)


def preferred_table(spark: SparkSession, name: str, data_dir: str, warehouse_dir: str | None = None,
                    secret: str | None = None) -> DataFrame:
    """The warehouse table when it exists and has rows, else the raw one.
    Encrypted notes are readable with their ``secret``; without it they say so."""
    table = read_table(spark, data_dir, name)
    if warehouse_dir is not None:
        stored = PartitionedTable(spark, f"{warehouse_dir}/{name}", hash_part(TABLE_KEYS[name]))
        if stored.exists() and not stored.read().isEmpty():
            table = stored.read()
    return table.withColumn("note_text", decrypt_text(F.col("note_text"), secret)) if name == "clinical_notes" else table
