"""Descriptive statistics operators: cross-tabs and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def crosstab(df: DataFrame, row_col: str, col_col: str, table_name: str) -> DataFrame:
    """Counts of every (row value, column value) pair of values that occur,
    zeros included.

    The distinct column values, a scalar array aggregated over the pair counts,
    are exploded per row value, and the counts are joined on: data rows are
    never paired, and values that differ in case, spaces or dots stay apart.
    """
    counts = (df.where(F.col(row_col).isNotNull() & F.col(col_col).isNotNull())
              .groupBy(F.col(row_col).cast("string").alias("row_value"), F.col(col_col).cast("string").alias("col_value"))
              .agg(F.count("*").alias("n")))
    columns = counts.agg(F.collect_set("col_value")).scalar()
    cells = counts.select("row_value").distinct().select("row_value", F.explode(columns).alias("col_value"))
    return cells.join(counts, ["row_value", "col_value"], "left").select(
        F.lit(table_name).alias("table_name"), "row_value", "col_value", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def equal_width_histogram(df: DataFrame, group: str, value: str, bins: int) -> DataFrame:
    """Per group, ``bins`` equal-width bins between min and max (max in the
    last bin; a constant group puts every value in bin 0), empty bins kept.

    Two aggregates: min/max per group, then counts per (group, bin) after a
    join with the per-group bounds.  Empty bins come from exploding the fixed
    bin sequence of each group.
    """
    vals = df.where(F.col(value).isNotNull()).select(group, value)
    bounds = vals.groupBy(group).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = (vals.join(bounds, group)
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
                  F.least(F.floor((F.col(value) - F.col("lo")) / width), F.lit(bins - 1))).cast("int"))
              .groupBy(group, "bin").count())
    grid = bounds.select(group, "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(binned, [group, "bin"], "left")
            .select(group, "bin",
                    (F.col("lo") + F.col("bin") * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width + width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n")))
