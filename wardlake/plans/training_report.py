"""Held-out figures and the active version of every trained model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.sources.tables import Tables

# Columns of the report and where their figures stand in the metrics of a version.
FIGURES = {"auc": "test.auc", "accuracy": "test.accuracy", "precision": "test.precision", "recall": "test.recall", "f1": "test.f1",
           "brier": "test.brier_score", "mae": "test.mae", "rmse": "test.rmse", "r2": "test.r2", "silhouette": "silhouette_score"}


def figure(metrics: Column, path: str) -> Column:
    """A number inside ``metrics`` (a variant); null for anything else."""
    value = F.try_variant_get(metrics, f"$.{path}", "variant")
    return F.when(F.schema_of_variant(value).rlike("^(DOUBLE|FLOAT|DECIMAL|BIGINT)"), value.try_cast("double"))


def training_report(registry: DataFrame) -> DataFrame:
    """One row per trained version: its place among the versions of its model,
    whether it is the active one, and its held-out figures.

    ``metrics`` is free-form JSON; absent figures, other values than numbers and
    unreadable texts give null.  Of several active versions the newest counts.
    """
    by_age = [F.col("trained_at"), F.col("model_id")]
    of_model = Window.partitionBy("model_name")
    newest = F.max(F.when(F.col("is_active"), F.struct(*by_age))).over(of_model)
    metrics = F.try_parse_json("metrics")
    return registry.select(
        "model_id", "model_name", "version", F.row_number().over(of_model.orderBy(*by_age)).cast("long").alias("version_no"),
        F.coalesce(F.struct(*by_age) == newest, F.lit(False)).alias("active"), "trained_at", "samples",
        *[figure(metrics, path).alias(name) for name, path in FIGURES.items()])


def model_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over the registry table."""
    return training_report(Tables(spark, data_dir)["model_registry"])


def _figure_sql(name: str, path: str) -> str:
    return (f"CASE WHEN json_type(m, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(m, '$.{path}') AS DOUBLE) END"
            f" AS {name}")


MODEL_TRAINING_REPORT_SQL = f"""
WITH r AS (SELECT *, CASE WHEN json_valid(metrics) THEN CAST(metrics AS JSON) END AS m FROM model_registry)
SELECT model_id, model_name, version, row_number() OVER (PARTITION BY model_name ORDER BY trained_at, model_id) AS version_no,
       is_active AND row_number() OVER (PARTITION BY model_name, is_active ORDER BY trained_at DESC, model_id DESC) = 1 AS active,
       trained_at, samples, {", ".join(_figure_sql(*x) for x in FIGURES.items())}
FROM r
"""
