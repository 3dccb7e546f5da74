"""Bronze / silver / gold lake: immutable landings, latest-snapshot silver
rebuild, gold marts, and a table registry that versions every commit."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.plans.etl import cleaned_batch
from wardlake.plans.marts import (CLEANERS, GOLD_ADMISSION_SUMMARY_SQL, GOLD_DEPARTMENT_STATS_SQL, admission_summary_frame,
                                  department_stats_frame)
from wardlake.plans.vitals import GOLD_ALERT_ROLLUP_SQL, distinct_readings, reading_alerts
from wardlake.session import run_dir
from wardlake.sources.lake import Catalog, VersionedTable, append_log, commit_table, list_dirs, path_exists
from wardlake.sources.tables import CLINICAL_SCHEMAS, CLINICAL_TABLES, TABLE_KEYS, Tables

LANDING_COLUMNS = ["_landed_at", "_batch_id", "dt"]


def bronze_path(lake_dir: str, source: str, table: str) -> str:
    return f"{lake_dir}/bronze/{source}/{table}"


def land_table(df: DataFrame, lake_dir: str, source: str, table: str, landing_date: str,
               batch_id: str, landed_at: dt.datetime) -> int:
    """Append ``df`` unchanged plus landing columns under the table's bronze
    folder, partitioned by ``dt``; returns the rows landed (0 = nothing
    written).  Existing partitions are never rewritten."""
    n = df.count()
    if n == 0:
        return 0
    (df.withColumn("_landed_at", F.lit(landed_at.isoformat(sep=" ")).cast("timestamp_ntz"))
     .withColumn("_batch_id", F.lit(batch_id))
     .withColumn("dt", F.lit(landing_date).cast("date"))
     .write.mode("append").partitionBy("dt").parquet(bronze_path(lake_dir, source, table)))
    return n


def list_bronze(spark: SparkSession, lake_dir: str, source: str, table: str) -> DataFrame:
    """Landed objects of a table: file, landing date and batch."""
    path = bronze_path(lake_dir, source, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file string, dt date, _batch_id string, rows bigint")
    return (spark.read.parquet(path).select(F.input_file_name().alias("file"), "dt", "_batch_id")
            .groupBy("file", "dt", "_batch_id").agg(F.count("*").alias("rows")))


def bronze_landing(spark: SparkSession, data_dir: str, source: str = "hospital",
                   landing_date: str = "2025-01-01", batch_id: str | None = None,
                   lake_dir: str | None = None, tables: Sequence[str] = tuple(CLINICAL_TABLES)) -> DataFrame:
    """Land the clinical tables into the bronze zone."""
    lake_dir = lake_dir or run_dir(spark, "lake")
    batch_id = batch_id or uuid.uuid4().hex[:12]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    t = Tables(spark, data_dir)
    rows = []
    for table in tables:
        n = land_table(t[table], lake_dir, source, table, landing_date, batch_id, now)
        if n:
            rows.append((table, dt.date.fromisoformat(landing_date), n))
    return spark.createDataFrame(rows, "table_name string, dt date, rows_landed bigint")


def latest_snapshot(bronze: DataFrame) -> DataFrame:
    """Rows of the latest landing (greatest dt, then _landed_at, then batch).

    Two steps: the latest landing key is one small aggregate, then a semi join
    keeps its rows; no per-row window over the whole history."""
    key = bronze.agg(F.max(F.struct("dt", "_landed_at", "_batch_id")).alias("k")).select("k.*")
    return bronze.join(key, ["dt", "_landed_at", "_batch_id"], "left_semi").drop(*LANDING_COLUMNS)


def lake_full_refresh(spark: SparkSession, data_dir: str, lake_dir: str | None = None,
                      source: str = "hospital", landing_date: str = "2025-01-01") -> DataFrame:
    """Land all raw clinical tables, rebuild silver from the latest bronze
    snapshots, then rebuild the gold marts.  Returns one row per step and
    table with its rows, version and status."""
    lake_dir = lake_dir or run_dir(spark, "lake")
    catalog = Catalog(spark, lake_dir)
    steps = []
    landed = bronze_landing(spark, data_dir, source, landing_date, lake_dir=lake_dir).collect()
    for r in landed:
        steps.append(("bronze", r.table_name, r.rows_landed, None, "landed"))
    silver = {}
    for table in CLINICAL_TABLES:
        path = bronze_path(lake_dir, source, table)
        if not path_exists(spark, path):
            silver[table] = spark.createDataFrame([], CLINICAL_SCHEMAS[table])
            steps.append(("silver", table, 0, None, "skipped_missing"))
            continue
        snap = latest_snapshot(spark.read.parquet(path))
        cleaner = CLEANERS.get(table)
        frame = cleaner(snap) if cleaner else snap
        version, rows = commit_table(spark, catalog, lake_dir, "silver", table, frame,
                                     latest_landing(spark.read.parquet(path)))
        silver[table] = VersionedTable(spark, f"{lake_dir}/silver/{table}").read(version)
        steps.append(("silver", table, rows, version, "committed"))
    bronze_adm = latest_snapshot(spark.read.parquet(bronze_path(lake_dir, source, "admissions")))
    gold = {
        "admission_summary": admission_summary_frame(bronze_adm, silver["diagnoses"], silver["medications"],
                                                     silver["lab_results"]),
        "department_stats": department_stats_frame(bronze_adm),
        "alert_rollup": reading_alerts(distinct_readings(silver["vital_signs"]))
        .groupBy("severity", "alert_type").agg(F.count("*").alias("alert_count")),
    }
    for name, frame in gold.items():
        version, rows = commit_table(spark, catalog, lake_dir, "gold", name, frame)
        steps.append(("gold", name, rows, version, "committed" if rows else "empty"))
    return spark.createDataFrame(steps, "step string, table_name string, rows bigint, version int, status string")


def latest_landing(bronze: DataFrame) -> str | None:
    """Batch id of the latest landing of a bronze table."""
    row = bronze.agg(F.max(F.struct("dt", "_landed_at", "_batch_id")).alias("k")).collect()[0].k
    return row["_batch_id"] if row else None


# Silver tables that an incremental run keeps up to date.
SILVER_TABLES = ["patients", "admissions", "diagnoses", "medications", "lab_results"]


def newest_landing(spark: SparkSession, lake_dir: str, source: str, table: str) -> DataFrame | None:
    """Rows of the table's last landing date; earlier ones are not read."""
    path = bronze_path(lake_dir, source, table)
    dates = [n for n in list_dirs(spark, path) if n.startswith("dt=")]
    return spark.read.option("basePath", path).parquet(f"{path}/{max(dates)}") if dates else None


def _refresh(spark: SparkSession, data_dir: str, tables: Sequence[str], lake_dir: str, source: str, landing_date: str) -> list[tuple]:
    catalog = Catalog(spark, lake_dir)
    steps = [("bronze", r.table_name, "built", r.rows_landed)
             for r in bronze_landing(spark, data_dir, source, landing_date, lake_dir=lake_dir, tables=tables).collect()]
    landed = {t: newest_landing(spark, lake_dir, source, t) for t in [*SILVER_TABLES, "vital_signs"]}
    built = {r.table_name: r for r in catalog.current().where("layer = 'silver'").collect()}
    silver = {}
    for table in SILVER_TABLES:
        batch, status = landed[table] is not None and latest_landing(landed[table]), "skipped"
        known = built.get(table)
        if not batch:
            silver[table] = spark.createDataFrame([], CLINICAL_SCHEMAS[table])
            continue
        if known is None or known.source_batch != batch:
            commit_table(spark, catalog, lake_dir, "silver", table, cleaned_batch(latest_snapshot(landed[table]), table), batch)
            status = "built"
        store = VersionedTable(spark, f"{lake_dir}/silver/{table}")
        silver[table] = store.read()
        steps.append(("silver", table, status, known.row_count if status == "skipped" else silver[table].count()))
    raw = {t: latest_snapshot(landed[t]) if landed[t] is not None else spark.createDataFrame([], CLINICAL_SCHEMAS[t])
           for t in ("admissions", "vital_signs")}
    gold = {"admission_summary": admission_summary_frame(raw["admissions"], silver["diagnoses"], silver["medications"], silver["lab_results"]),
            "department_stats": department_stats_frame(raw["admissions"]),
            "alert_rollup": reading_alerts(distinct_readings(raw["vital_signs"])).groupBy("severity", "alert_type").agg(F.count("*").alias("alert_count"))}
    steps += [("gold", name, "built", commit_table(spark, catalog, lake_dir, "gold", name, frame)[1]) for name, frame in gold.items()]
    return [s for s in steps if s[3]]


def lake_incremental_refresh(spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(CLINICAL_TABLES), lake_dir: str | None = None,
                             source: str = "hospital", landing_date: str = "2025-01-01") -> DataFrame:
    """Land new snapshots of ``tables``, rebuild the silver tables whose latest
    landing is not built yet, then the gold marts.

    One row per layer and table that has rows: ``built`` or ``skipped``, with the
    rows landed now or stored after the run.  Each run is logged, also one that
    fails; a table that never landed counts as empty.
    """
    lake_dir = lake_dir or run_dir(spark, "lake")
    started = dt.datetime.now(dt.timezone.utc)
    run = {"run_id": uuid.uuid4().hex[:12], "job_name": "lake_refresh", "mode": "incremental", "started_at": started}
    try:
        steps = _refresh(spark, data_dir, tables, lake_dir, source, landing_date)
    except Exception as error:
        append_log(spark, f"{lake_dir}/_runs", run | {"status": "failed", "finished_at": dt.datetime.now(dt.timezone.utc), "error": str(error)[:500]})
        raise
    append_log(spark, f"{lake_dir}/_runs", run | {"status": "success", "finished_at": dt.datetime.now(dt.timezone.utc), "rows": sum(s[3] for s in steps)})
    return spark.createDataFrame(steps, "layer string, table_name string, status string, row_count long")


LAKE_INCREMENTAL_REFRESH_SQL = f"""
WITH bronze AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}" for t in CLINICAL_TABLES)}),
silver AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(DISTINCT {TABLE_KEYS[t]}) AS n FROM {t}" for t in SILVER_TABLES)}),
gold AS (SELECT 'admission_summary' AS table_name, count(*) AS n FROM ({GOLD_ADMISSION_SUMMARY_SQL})
         UNION ALL SELECT 'department_stats', count(*) FROM ({GOLD_DEPARTMENT_STATS_SQL})
         UNION ALL SELECT 'alert_rollup', count(*) FROM ({GOLD_ALERT_ROLLUP_SQL}))
SELECT layer, table_name, 'built' AS status, n AS row_count
FROM (SELECT 'bronze' AS layer, * FROM bronze UNION ALL SELECT 'silver', * FROM silver UNION ALL SELECT 'gold', * FROM gold) WHERE n > 0
"""


def lake_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current version, rows and source landing of every registered table."""
    return Catalog(spark, lake_dir).current()
