"""Bedside vital-sign jobs: early-warning scores, per-admission aggregates,
trailing monitoring, latest reading and threshold alerts.

Re-sent copies of a reading share its vital_id and are identical, so every job
first keeps one row per vital_id.  One admission may hold a tenth of all
readings: aggregates rely on map-side partial aggregation, and the trailing
window splits each admission's timeline into window-length slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.clinical import news_score_of, vital_alert
from wardlake.functions.common import epoch_micros, round_half_up
from wardlake.operators.latest import latest_by
from wardlake.sources.tables import Tables

SIGNALS = ["heart_rate", "respiratory_rate", "systolic_bp", "diastolic_bp", "temperature_c",
           "spo2", "lactate"]
ALERT_SIGNALS = ["heart_rate", "respiratory_rate", "temperature_c", "lactate", "systolic_bp", "spo2"]
HOUR_US = 3_600_000_000


def distinct_readings(vitals: DataFrame) -> DataFrame:
    """One row per vital_id: re-sent copies are identical rows, so a distinct
    over all columns (a hash aggregate on the row) removes them."""
    return vitals.distinct()


def with_news(readings: DataFrame) -> DataFrame:
    return readings.withColumn("news_score", news_score_of())


def news_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-warning score of every distinct reading."""
    v = distinct_readings(Tables(spark, data_dir)["vital_signs"])
    return v.select("vital_id", "admission_id", "recorded_at", news_score_of().alias("news_score"))


def _points_sql(col: str, rules: list[tuple[str, int]]) -> str:
    whens = " ".join(f"WHEN {cond} THEN {pts}" for cond, pts in rules)
    return f"coalesce(CASE {whens} ELSE 0 END, 0)"


NEWS_SCORE_EXPR_SQL = " + ".join([
    _points_sql("heart_rate", [("heart_rate <= 40 OR heart_rate >= 131", 3),
                               ("heart_rate <= 50 OR heart_rate >= 111", 2),
                               ("heart_rate <= 60 OR heart_rate >= 101", 1)]),
    _points_sql("respiratory_rate", [("respiratory_rate <= 8 OR respiratory_rate >= 25", 3),
                                     ("respiratory_rate >= 21", 2), ("respiratory_rate >= 19", 1)]),
    _points_sql("temperature_c", [("temperature_c <= 35.0", 3), ("temperature_c >= 39.1", 2),
                                  ("temperature_c >= 38.1", 1)]),
    _points_sql("systolic_bp", [("systolic_bp <= 90 OR systolic_bp >= 220", 3),
                                ("systolic_bp <= 100", 2), ("systolic_bp <= 110", 1)]),
    _points_sql("spo2", [("spo2 <= 91", 3), ("spo2 <= 93", 2), ("spo2 <= 95", 1)]),
])

DISTINCT_READINGS_CTE = "r AS (SELECT DISTINCT * FROM vital_signs)"

NEWS_SCORE_READINGS_SQL = f"""
WITH {DISTINCT_READINGS_CTE}
SELECT vital_id, admission_id, recorded_at, CAST({NEWS_SCORE_EXPR_SQL} AS INTEGER) AS news_score FROM r
"""


def admission_vital_stats(readings: DataFrame) -> DataFrame:
    """Wide per-admission aggregate: reading count and count, mean, sample std
    (0.0 for one value), min and max of every signal."""
    aggs = [F.count("*").alias("n_readings")]
    for s in SIGNALS:
        x = F.col(s).cast("double")
        aggs += [F.count(x).alias(f"{s}__n"), F.avg(x).alias(f"{s}__mean"),
                 F.stddev_samp(x).alias(f"{s}__std"), F.min(x).alias(f"{s}__min"),
                 F.max(x).alias(f"{s}__max")]
    out = readings.groupBy("admission_id").agg(*aggs)
    for s in SIGNALS:
        out = out.withColumn(f"{s}__std", F.when(F.col(f"{s}__n") == 1, F.lit(0.0))
                             .otherwise(F.col(f"{s}__std")))
    return out


def vitals_admission_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (admission, signal): readings, values, mean, std, min and max."""
    stats = admission_vital_stats(distinct_readings(Tables(spark, data_dir)["vital_signs"]))
    rows = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(f"{s}__n").alias("n_values"),
                              F.col(f"{s}__mean").alias("mean"), F.col(f"{s}__std").alias("std"),
                              F.col(f"{s}__min").alias("min"), F.col(f"{s}__max").alias("max"))
                     for s in SIGNALS])
    return (stats.select("admission_id", "n_readings", F.explode(rows).alias("x"))
            .select("admission_id", "x.signal", "n_readings", "x.n_values", "x.mean", "x.std",
                    "x.min", "x.max"))


VITALS_ADMISSION_AGGREGATE_SQL = f"""
WITH {DISTINCT_READINGS_CTE},
s AS (SELECT * FROM (VALUES {", ".join(f"('{s}')" for s in SIGNALS)}) v(signal)),
l AS (SELECT r.admission_id, s.signal,
             CASE s.signal {" ".join(f"WHEN '{s}' THEN CAST({s} AS DOUBLE)" for s in SIGNALS)} END AS x
      FROM r, s)
SELECT admission_id, signal, count(*) AS n_readings, count(x) AS n_values, avg(x) AS mean,
       CASE WHEN count(x) = 1 THEN 0.0 ELSE stddev_samp(x) END AS std, min(x) AS min, max(x) AS max
FROM l GROUP BY admission_id, signal
"""


def trailing_window(readings: DataFrame, key: str, window_us: int, aggs: list) -> DataFrame:
    """Per row, aggregates over rows of the same key in [t - window, t].

    The timeline of every key is cut into window-length slots; a slot's rows
    are window-ordered together with a copy of the previous slot's rows as
    context.  A partition therefore holds two slots of one key, never a hot
    key's whole history.
    """
    base = readings.withColumn("_us", epoch_micros(F.col("recorded_at")))
    slot = F.floor(F.col("_us") / F.lit(window_us))
    roles = F.array(F.struct(slot.alias("s"), F.lit(True).alias("p")),
                    F.struct((slot + 1).alias("s"), F.lit(False).alias("p")))
    both = base.select("*", F.explode(roles).alias("_r")).select(
        "*", F.col("_r.s").alias("_slot"), F.col("_r.p").alias("_probe")).drop("_r")
    w = Window.partitionBy(key, "_slot").orderBy("_us").rangeBetween(-window_us, 0)
    out = both
    for name, agg in aggs:
        out = out.withColumn(name, agg.over(w))
    return out.where("_probe").drop("_probe", "_slot", "_us")


def vitals_trailing_monitor(spark: SparkSession, data_dir: str, window_hours: int = 6) -> DataFrame:
    """Trailing-window monitoring of every reading with deterioration status."""
    v = with_news(distinct_readings(Tables(spark, data_dir)["vital_signs"]))
    out = trailing_window(v, "admission_id", window_hours * HOUR_US, [
        ("window_readings", F.count("*")),
        ("window_max_news", F.max("news_score")),
        ("window_mean_heart_rate", F.avg("heart_rate")),
    ])
    det = round_half_up(F.least(F.col("news_score") / 15.0, F.lit(1.0)), 4)
    status = (F.when((F.col("news_score") >= 7) | (F.col("deterioration") >= 0.7), "critical")
              .when((F.col("news_score") >= 5) | (F.col("deterioration") >= 0.5), "warning")
              .otherwise("stable"))
    return (out.withColumn("deterioration", det).withColumn("status", status)
            .select("vital_id", "admission_id", "recorded_at", "news_score", "window_readings",
                    "window_max_news", "window_mean_heart_rate", "deterioration", "status"))


VITALS_TRAILING_MONITOR_SQL = f"""
WITH {DISTINCT_READINGS_CTE},
n AS (SELECT *, CAST({NEWS_SCORE_EXPR_SQL} AS INTEGER) AS news_score FROM r),
w AS (SELECT vital_id, admission_id, recorded_at, news_score,
             count(*) OVER win AS window_readings, max(news_score) OVER win AS window_max_news,
             avg(heart_rate) OVER win AS window_mean_heart_rate,
             round(least(news_score / 15.0, 1.0), 4) AS deterioration
      FROM n WINDOW win AS (PARTITION BY admission_id ORDER BY recorded_at
                            RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND CURRENT ROW))
SELECT *, CASE WHEN news_score >= 7 OR deterioration >= 0.7 THEN 'critical'
               WHEN news_score >= 5 OR deterioration >= 0.5 THEN 'warning' ELSE 'stable' END AS status
FROM w
"""


def last_readings(vitals: DataFrame) -> DataFrame:
    """Latest reading per admission: greatest recorded_at, then vital_id."""
    return latest_by(vitals, ["admission_id"], ["recorded_at", "vital_id"],
                     ["admission_id", "vital_id", "heart_rate", "respiratory_rate", "systolic_bp",
                      "diastolic_bp", "temperature_c", "spo2", "lactate", "recorded_at"])


def last_vital_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_readings(Tables(spark, data_dir)["vital_signs"])


LAST_VITAL_READING_SQL = """
SELECT admission_id, vital_id, heart_rate, respiratory_rate, systolic_bp, diastolic_bp,
       temperature_c, spo2, lactate, recorded_at
FROM vital_signs
QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC, vital_id DESC) = 1
"""


def reading_alerts(readings: DataFrame) -> DataFrame:
    """Threshold alerts of readings: one row per breaching signal.

    The same rule expression serves the batch table and the reading stream.
    """
    pairs = F.array(*[F.struct(F.lit(s).alias("vital_key"), F.col(s).cast("double").alias("value"))
                      for s in ALERT_SIGNALS])
    x = readings.select("vital_id", "admission_id", "recorded_at", F.explode(pairs).alias("p"))
    x = x.select("vital_id", "admission_id", "recorded_at", "p.vital_key", "p.value",
                 vital_alert(F.col("p.vital_key"), F.col("p.value")).alias("a"))
    return (x.where(F.col("a").isNotNull())
            .select(F.concat_ws(":", F.col("vital_id").cast("string"), F.col("vital_key")).alias("alert_id"),
                    "vital_id", "admission_id", "vital_key", "value",
                    F.lit("vitals_deterioration").alias("alert_type"),
                    F.col("a.severity").alias("severity"), F.col("a.risk_score").alias("risk_score"),
                    "recorded_at"))


def vital_sign_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vital-sign rules applied to the stored readings."""
    return reading_alerts(distinct_readings(Tables(spark, data_dir)["vital_signs"]))


def _alert_case_sql(col: str, rules) -> str:
    whens = " ".join(f"WHEN {col} {op} {thr} THEN {{'severity': '{sev}', 'risk_score': {risk}}}"
                     for op, thr, sev, risk in rules)
    return f"CASE {whens} END"


def _vital_alerts_sql() -> str:
    from wardlake.functions.clinical import VITAL_ALERT_RULES
    parts = []
    for s in ALERT_SIGNALS:
        parts.append(f"SELECT vital_id, admission_id, recorded_at, '{s}' AS vital_key, "
                     f"CAST({s} AS DOUBLE) AS value, {_alert_case_sql(s, VITAL_ALERT_RULES[s])} AS a "
                     f"FROM r WHERE {s} IS NOT NULL")
    return (f"WITH {DISTINCT_READINGS_CTE}, x AS ({' UNION ALL '.join(parts)})\n"
            "SELECT CAST(vital_id AS VARCHAR) || ':' || vital_key AS alert_id, vital_id, admission_id, "
            "vital_key, value, 'vitals_deterioration' AS alert_type, a.severity AS severity, "
            "CAST(a.risk_score AS DOUBLE) AS risk_score, recorded_at FROM x WHERE a IS NOT NULL")


VITAL_SIGN_THRESHOLD_ALERTS_SQL = _vital_alerts_sql()


def gold_alert_rollup(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count of active alerts by severity and type; written as the gold
    alert_rollup table (overwritten) when ``output_dir`` is given."""
    alerts = vital_sign_threshold_alerts(spark, data_dir)
    rollup = alerts.groupBy("severity", "alert_type").agg(F.count("*").alias("alert_count"))
    if output_dir is not None:
        rollup.write.mode("overwrite").parquet(output_dir)
        return spark.read.parquet(output_dir)
    return rollup


GOLD_ALERT_ROLLUP_SQL = f"""
WITH a AS ({VITAL_SIGN_THRESHOLD_ALERTS_SQL})
SELECT severity, alert_type, count(*) AS alert_count FROM a GROUP BY 1, 2
"""
