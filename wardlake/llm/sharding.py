"""Shards of near-equal bytes by sampled splitters.

A size-weighted sample of the keys gives quantile boundaries, records are
range-partitioned by them, and ranges that turn out overfull are divided again.
The exact bytes and rows before each range then place every record.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.common import read_table, stored

# Rows that one range may hold; the number of ranges, and so the splitters and
# range totals on the driver, is at most a few times the rows divided by this.
ROWS_PER_RANGE = 250_000
RANGES_PER_SHARD = 40
SAMPLES_PER_RANGE = 20


def _range_of(splitters: list[tuple[int, int]]):
    """Column function: how many splitters are at or below (key, row)."""
    keys = np.array([k for k, _ in splitters], np.int64)
    rows = np.array([r for _, r in splitters], np.int64)

    @F.pandas_udf("long")
    def place(key: pd.Series, row: pd.Series) -> pd.Series:
        k, r = key.to_numpy(), row.to_numpy()
        at, end = np.searchsorted(keys, k, "left"), np.searchsorted(keys, k, "right")
        for first in np.unique(at[at < end]):  # several splitters within one key
            own = (at == first) & (end > first)
            last = end[own][0]
            at[own] = first + np.searchsorted(rows[first:last], r[own], "right")
        return pd.Series(at)

    return place


def _sample(records: DataFrame, weight: float, seed: int) -> list[tuple[int, int]]:
    """Keys drawn with a chance of ``weight`` per byte; the draw depends on
    the record alone, so a repeated task draws the same."""
    draw = F.pmod(F.xxhash64("key", "row", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return sorted((r["key"], r["row"]) for r in records.where(draw < F.col("size") * weight).select("key", "row").collect())


def find_splitters(records: DataFrame, shards: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """Splitters, and (range, rows, bytes) of every range that has rows."""
    total = records.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    if not total["n"]:
        return [], []
    ranges = max(shards * RANGES_PER_SHARD, total["n"] // ROWS_PER_RANGE)
    splitters = _sample(records, ranges * SAMPLES_PER_RANGE / total["size"], 0)[SAMPLES_PER_RANGE - 1::SAMPLES_PER_RANGE]
    seed = 0
    while True:
        placed = records.withColumn("range", _range_of(splitters)("key", "row"))
        found = sorted((r["range"], r["n"], r["size"]) for r in placed.groupBy("range").agg(
            F.count("*").alias("n"), F.sum("size").alias("size")).collect())
        overfull = {r: n for r, n, _ in found if n > 2 * ROWS_PER_RANGE}
        if not overfull:
            return splitters, found
        seed += 1
        inside = placed.where(F.col("range").isin(list(overfull))).withColumn("size", F.lit(1))
        drawn = _sample(inside, SAMPLES_PER_RANGE / ROWS_PER_RANGE, seed)
        splitters = sorted({*splitters, *drawn[SAMPLES_PER_RANGE - 1::SAMPLES_PER_RANGE]})


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Put all documents, in order of ``doc_id``, into ``shards`` shards whose
    bytes differ by little more than one document.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus eight for the
    id), ``text_crc32``, ``shard`` and ``slot`` (from 0 in each shard).  A null
    text has no bytes, a null id comes first, rows with equal ids are kept
    apart and may fall into neighbouring shards, other columns are ignored,
    and no documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    records = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key")), "shard-records")
    splitters, ranges = find_splitters(records, shards)
    before, rows, size = [], 0, 0
    for number, n, b in ranges:
        before.append((number, rows, size))
        rows, size = rows + n, size + b
    starts = docs.sparkSession.createDataFrame(before, "range long, rows_before long, size_before long")
    inside = Window.partitionBy("range").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("size_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = (records.withColumn("range", _range_of(splitters)("key", "row")).join(starts, "range")
              .select("doc_id", "size", "text_crc32",
                      F.floor(middle * shards / max(size, 1)).cast("int").alias("shard"),
                      (F.col("rows_before") + F.row_number().over(Window.partitionBy("range").orderBy("key", "row")))
                      .alias("rank")))
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_by_bytes(read_table(spark, data_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
