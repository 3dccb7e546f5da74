"""Helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the cluster's shared folder and read
    it back: later steps restart from the table, not from the input."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_keys(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``df`` with a number of its own for each row, whatever ids repeat or are
    null, and the name of that column.  It is stored, as a second reading could
    number the rows otherwise."""
    row = free_name(df, "_row")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), job), row


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
