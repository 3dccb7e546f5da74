"""Search for benchmark items inside documents.

Size-partitioned MinHash containment search: items are classed by their number
of word shingles, and each class has a sketch length, the smallest hashes of an
item, long enough that a document with the wanted share of the item's shingles
must hold one of them, however long the document is.  Documents that meet a
sketch are then verified by exact shingle containment.  All of it is built-in
functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.common import read_table, with_row_keys

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _joined(hashes: str, other: str, shift: int) -> Column:
    """Hash of each element with the one ``shift`` places on in ``other``."""
    n = F.greatest(F.size(other) - shift, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(other, F.lit(shift + 1), n), lambda a, b: F.xxhash64(a, b))


def _with_shingle_hashes(rows: DataFrame) -> DataFrame:
    """Adds ``hashes``: one 64-bit hash per shingle of ``words``."""
    return (rows.withColumn("one", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("two", _joined("one", "one", 1)).withColumn("four", _joined("two", "two", 2))
            .withColumn("hashes", _joined("four", "one", SHINGLE_WORDS - 1)).drop("one", "two", "four"))


def _shingles(words: str) -> Column:
    """The distinct shingles of a column of words, as text."""
    return F.when(F.size(words) >= SHINGLE_WORDS, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1)),
        lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " ")))).otherwise(F.array().cast("array<string>"))


def sketches(items: DataFrame) -> DataFrame:
    """One row per item and sketch hash.  An item of class ``c`` has up to
    ``2 ** (c + 1) - 1`` shingles; missing a fifth of them still leaves one of
    the sketch."""
    hashed = _with_shingle_hashes(items.select("item_id", _words(F.col("text")).alias("words"))).select(
        "item_id", F.sort_array(F.array_distinct("hashes")).alias("hashes"))
    size_class = F.floor(F.log2(F.size("hashes")))
    length = F.floor((F.pow(F.lit(2), size_class + 1) - 1) * (1 - CONTAINMENT) + 1e-6).cast("int") + 1
    return hashed.select("item_id", F.explode_outer(F.slice("hashes", F.lit(1), length)).alias("hash"))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document's text holds at
    least 80 % of the item's distinct five-word shingles, with
    ``item_shingles``, ``shared_shingles`` and ``containment``.

    Case and punctuation are ignored.  Null and empty texts, and items under
    five words, match nothing; rows with equal ids give one pair with the
    highest share; null ids are reported as null; other columns are ignored.
    """
    # The search goes by row, as items without an id must be found too.
    items, row = with_row_keys(items.select(F.col("item_id").alias("given_id"), "text"), "searched-items")
    items = items.withColumnRenamed(row, "item_id")
    hashed = _with_shingle_hashes(docs.select("doc_id", _words(F.col("text")).alias("words")))
    # The outer form keeps Spark from filtering on the size of ``hashes``, which
    # would work them out once more at the scan.
    candidates = (hashed.select("doc_id", F.explode_outer("hashes").alias("hash"))
                  .join(sketches(items), "hash").select("doc_id", "item_id").distinct())
    found = candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids")).withColumnRenamed("doc_id", "found_id")
    texts = (docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")))
             .select("doc_id", "item_ids", _words(F.col("text")).alias("words"))
             .select("doc_id", F.explode("item_ids").alias("item_id"), _shingles("words").alias("shingles")))
    wanted = items.select("item_id", "given_id", _words(F.col("text")).alias("words")).select(
        "item_id", "given_id", _shingles("words").alias("item_shingles"))
    shared = texts.join(wanted, "item_id").select(
        "doc_id", F.col("given_id").alias("item_id"), F.size("item_shingles").alias("item_shingles"),
        F.size(F.array_intersect("item_shingles", "shingles")).alias("shared_shingles"))
    return (shared.where(F.col("shared_shingles") >= CONTAINMENT * F.col("item_shingles"))
            .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles")).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("containment", "item_shingles", "shared_shingles")).alias("best"))
            .select("doc_id", "item_id", "best.item_shingles", "best.shared_shingles", "best.containment"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows in whose text no item was found, with all their columns.  Other
    rows with the same ``doc_id`` have no part in it."""
    rows, row = with_row_keys(docs, "searched-rows")
    found = find_items(rows.select(F.col(row).alias("doc_id"), "text"), items).select(F.col("doc_id").alias(row)).distinct()
    return rows.join(found, row, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any of the documents."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
