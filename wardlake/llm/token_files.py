"""Token ids of a corpus as ORC files.

Documents are range-partitioned by id, encoded, and written in ascending id
order.  ORC keeps ids as run-length encoded integers in stripes that are read
in parallel; row indexes and Bloom filters on ``doc_id`` let a lookup skip the
stripes and row groups that cannot hold a document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.common import read_table, tokenizer_file
from wardlake.llm.tokens import encoder, slices
from wardlake.session import run_dir

ORC_OPTIONS = {
    "orc.compress": "ZSTD",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text, each followed by ``end_id``, to ``path``.

    Columns of the files: ``doc_id``, ``file_no`` (files in ascending order of
    their ids), ``start_in_file``, ``n_tokens`` and ``tokens``.  A null text
    counts as empty; rows with a null id come first; repeated rows are all
    kept; other columns of ``docs`` are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, offsets = encoder(tokenizer).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(np.int32)
            offsets = offsets + np.arange(len(offsets))
            n = len(offsets) - 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(n, file_no, np.int32)), pa.array(start + offsets[:-1]),
                 pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))],
                names=["doc_id", "file_no", "start_in_file", "n_tokens", "tokens"])
            start += int(offsets[-1])

    # The row number keeps copies of one id apart, so that they can fill several ranges.
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    ordered = keyed.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    encoded = ordered.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, file_no int, start_in_file long, n_tokens long, tokens array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids of all documents
    before them.  A filter on ``doc_id`` reaches the files' indexes."""
    files = spark.read.schema("doc_id long, file_no int, start_in_file long, n_tokens long, tokens array<int>").orc(path)
    # One row per file.
    sizes = files.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    return files.join(F.broadcast(starts), "file_no").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` of each document's ids as little-endian 32-bit integers,
    in place of the ids."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            raw = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            ends = 4 * lists.offsets.to_numpy().astype(np.int64)
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into files and report, from the files, where each
    document starts, its length and the checksum of its ids."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=2)
    return with_checksums(read_token_files(spark, path))
