"""Latest row per key.

Implemented as ``groupBy(key).agg(max(struct(order..., payload...)))``: a hash
aggregate with map-side partial aggregation, so a hot key is pre-reduced in
every task before the shuffle and no key's rows are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADMISSION_ORDER = ("landed_at", "batch_id", "line_no")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Rows equal on the whole order tuple must be identical copies (the tables
    promise this), so the choice among them does not matter.  Output keeps the
    input column order.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys]
    fields = list(order) + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c).alias(c) for c in fields])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])


def current_admissions(admissions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current admission records: per non-null admission_id the landing with the
    greatest (landed_at, batch_id, line_no)."""
    cols = list(columns or admissions.columns)
    for c in ADMISSION_ORDER:
        if c not in cols:
            cols.append(c)
    if "admission_id" not in cols:
        cols.insert(0, "admission_id")
    keyed = admissions.where(F.col("admission_id").isNotNull())
    out = latest_by(keyed, ["admission_id"], ADMISSION_ORDER, cols)
    if columns:
        out = out.select(*columns)
    return out


def latest_score(risk_scores: DataFrame, model_name: str | None = None,
                 non_null: bool = True) -> DataFrame:
    """Latest score per (model_name, admission_id) by (scored_at, score_id)."""
    df = risk_scores
    if model_name is not None:
        df = df.where(F.col("model_name") == model_name)
    if non_null:
        df = df.where(F.col("score").isNotNull())
    return latest_by(df, ["model_name", "admission_id"], ["scored_at", "score_id"],
                     ["model_name", "admission_id", "score", "scored_at", "score_id",
                      "model_version"])
