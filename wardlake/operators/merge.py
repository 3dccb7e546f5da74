"""Key-based merge of a batch into a stored table (upsert, insert-only and
replace), expressed with anti/left joins so that no key set is ever collected
to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Target after an upsert of ``batch`` (one row per key): new keys are
    inserted, existing keys get every batch column; columns only the target
    has are kept from the target row."""
    if target is None:
        return batch
    extra = [c for c in target.columns if c not in batch.columns]
    if extra:
        keep = target.select(key, *extra)
        batch = batch.join(keep, key, "left")
    untouched = target.join(batch.select(key), key, "left_anti")
    return untouched.unionByName(batch, allowMissingColumns=True)


def split_counts(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """One row: inserted (batch keys absent from the target) and updated
    (batch keys present), from one left join of distinct keys."""
    keys = batch.select(key).distinct()
    if target is None:
        return keys.agg(F.count("*").alias("inserted"), F.lit(0).cast("bigint").alias("updated"))
    known = target.select(key).distinct().withColumn("_known", F.lit(True))
    joined = keys.join(known, key, "left")
    return joined.agg(F.count_if(F.col("_known").isNull()).alias("inserted"),
                      F.count_if(F.col("_known").isNotNull()).alias("updated"))


def insert_new_only(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Append only the batch rows whose key is not in the target."""
    if target is None:
        return batch
    return target.unionByName(batch.join(target.select(key), key, "left_anti"))
