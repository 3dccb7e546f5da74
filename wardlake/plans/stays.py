"""Jobs over the sequence of hospital stays: returns within 30 days, beds
occupied per day, and the linked research release."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.common import parse_wallclock
from wardlake.functions.text import decade, pseudonym, redact_dates
from wardlake.operators.latest import current_admissions, latest_by
from wardlake.plans.operations import CONSENT_LEDGER_VIEW_SQL, consent_ledger_view
from wardlake.plans.privacy import DEFAULT_SALT
from wardlake.plans.sql_common import CURRENT_ADMISSIONS_CTE, parsed_date
from wardlake.session import run_dir
from wardlake.sources.lake import append_log
from wardlake.sources.tables import Tables

RETURN_DAYS = 30


def _stays(admissions: DataFrame, columns: list[str]) -> DataFrame:
    """Current admissions with the parsed ``start`` and ``end`` of the stay."""
    rows = current_admissions(admissions, ["admission_id", "admission_date", "discharge_date", *columns])
    return rows.select("admission_id", *columns, parse_wallclock(F.col("admission_date")).alias("start"),
                       parse_wallclock(F.col("discharge_date")).alias("end"))


def thirty_day_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current admission with the patient's next stay, whether that began
    within 30 days, and whether the recorded readmission flag agrees.

    Starts and ends of a patient's stays form one timeline, read backwards: the
    start seen last is the next one.  No two stays are ever paired.
    """
    stays = _stays(Tables(spark, data_dir)["admissions"], ["patient_id", "readmission_flag"])
    known = F.col("patient_id").isNotNull() & F.col("end").isNotNull()
    start = F.struct(F.col("start").alias("time"), F.col("admission_id").alias("id"))
    later = F.lead(start).over(Window.partitionBy("patient_id").orderBy("start", "admission_id"))
    starts = stays.where("patient_id is not null and start is not null").select(
        "*", F.col("start").alias("time"), F.lit(0).alias("kind"), F.struct(start.alias("first"), later.alias("second")).alias("seen"))
    ends = stays.where(known).select("*", F.col("end").alias("time"), F.lit(1).alias("kind"))
    backwards = Window.partitionBy("patient_id").orderBy(F.desc("time"), "kind", F.desc("admission_id")).rowsBetween(Window.unboundedPreceding, 0)
    seen = starts.unionByName(ends, allowMissingColumns=True).withColumn("seen", F.last("seen", ignorenulls=True).over(backwards)).where("kind = 1")
    # A stay that ends as it starts would else be its own next one.
    following = F.when(F.col("seen.first.id") == F.col("admission_id"), F.col("seen.second")).otherwise(F.col("seen.first"))
    rows = seen.withColumn("next", following).select(*stays.columns, "next").unionByName(stays.where(~known), allowMissingColumns=True)
    days = F.timestamp_diff("SECOND", F.col("end"), F.col("next.time")) / 86400
    recorded = F.col("readmission_flag") != 0
    readmitted = F.when(known, F.coalesce(days <= RETURN_DAYS, F.lit(False)))
    return rows.select("admission_id", "patient_id", F.col("next.id").alias("next_admission_id"), days.alias("days_to_next"),
                       readmitted.alias("readmitted"), recorded.alias("recorded"), (readmitted == recorded).alias("agrees"))


def stay_days(admissions: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """``department``, ``first`` and ``last`` day of every stay with a start,
    and whether its end is ``predicted`` by the latest length-of-stay score."""
    scores = risk_scores.where((F.col("model_name") == "los") & (F.abs("score") < float("inf")))
    days = latest_by(scores, ["admission_id"], ["scored_at", "score_id"], ["admission_id", "score", "scored_at", "score_id"]).select(
        "admission_id", F.ceil("score").cast("int").alias("days"))
    first = F.col("start").cast("date")
    last = F.when(F.col("end").isNull(), F.date_add(first, F.coalesce("days", F.lit(1)) - 1)).otherwise(F.date_sub(F.col("end").cast("date"), 1))
    return _stays(admissions, ["department"]).where("start is not null").join(days, "admission_id", "left").select(
        "department", first.alias("first"), F.greatest(first, last).alias("last"), F.col("end").isNull().alias("predicted"))


def department_bed_occupancy(spark: SparkSession, data_dir: str, from_day: str | None = None, to_day: str | None = None) -> DataFrame:
    """Beds occupied, of these by stays of predicted length, and admissions per
    department and day.

    Only the days on which a number changes are summed up; they are spread over
    the days in between at the end, so long stays cost no more than short ones.
    """
    t = Tables(spark, data_dir)
    stays = stay_days(t["admissions"], t["risk_scores"])
    starts = stays.selectExpr("department", "first as day", "1L as beds", "bigint(predicted) as guessed", "1L as admitted")
    ends = stays.selectExpr("department", "date_add(last, 1) as day", "-1L as beds", "-bigint(predicted) as guessed", "0L as admitted")
    daily = starts.unionByName(ends).groupBy("department", "day").agg(*[F.sum(c).alias(c) for c in ("beds", "guessed", "admitted")])
    by_day = Window.partitionBy("department").orderBy("day")
    levels = daily.select("department", F.col("day").alias("since"), F.sum("beds").over(by_day).alias("occupied"),
                          F.sum("guessed").over(by_day).alias("predicted"), "admitted", F.lead("day").over(by_day).alias("until"))
    period = stays.agg(F.min("first").alias("a"), F.max("first").alias("b")).first()
    a, b = (F.lit(given or found).cast("date") for given, found in ((from_day, period.a), (to_day, period.b)))
    shown = levels.where((F.col("occupied") > 0) & (F.col("since") <= b) & (F.col("until") > a))
    days = F.sequence(F.greatest("since", a), F.least(F.date_sub("until", 1), b))
    return shown.withColumn("day", F.explode(days)).select(
        "department", "day", "occupied", "predicted", F.when(F.col("day") == F.col("since"), F.col("admitted")).otherwise(0).cast("long").alias("admitted"))


def consented_research_dataset(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT, output_dir: str | None = None) -> DataFrame:
    """De-identified admissions with their codes, medications and lab values, of
    patients whose research consent is in force.  Written as files for the
    requester, with a log entry of the rows released."""
    output_dir = output_dir or run_dir(spark, "research_release")
    t = Tables(spark, data_dir)
    consent = consent_ledger_view(spark, data_dir).where("purpose = 'research' and in_force").select("patient_id").distinct()
    columns = ["patient_id", "department", "admission_type", "length_of_stay", "icu_required", "readmission_flag"]
    stays = _stays(t["admissions"], columns).join(t["patients"].select("patient_id", "age", "gender"), "patient_id").join(consent, "patient_id", "left_semi")
    number = F.row_number().over(Window.partitionBy("patient_id").orderBy(F.asc_nulls_last("start"), "admission_id"))

    def listed(table: str, values: Column, name: str) -> DataFrame:
        return t[table].join(stays.select("admission_id"), "admission_id", "left_semi").groupBy("admission_id").agg(values.alias(name))

    parts = [listed("diagnoses", F.sort_array(F.collect_set("icd_code")), "icd_codes"),
             listed("medications", F.sort_array(F.collect_set("medication_name")), "medications"),
             listed("lab_results", F.sort_array(F.collect_list(F.when(F.col("result_value").isNotNull(), F.struct("test_name", "result_value")))), "labs")]
    rows = stays.withColumn("admission_no", number)
    for part in parts:
        rows = rows.join(part, "admission_id", "left")
    empty = {"icd_codes": "array<string>", "medications": "array<string>", "labs": "array<struct<test_name string, result_value double>>"}
    rows = rows.withColumns({c: F.coalesce(c, F.array().cast(kind)) for c, kind in empty.items()})
    release = rows.select(
        pseudonym(F.col("patient_id"), salt).alias("patient_id"), "admission_no", decade(F.col("age")).alias("age"),
        *[redact_dates(F.col(c)).alias(c) for c in ("gender", "department", "admission_type")], "length_of_stay", "icu_required", "readmission_flag",
        *[F.transform(c, redact_dates).alias(c) for c in ("icd_codes", "medications")],
        F.transform("labs", lambda x: F.struct(redact_dates(x["test_name"]).alias("test_name"), x["result_value"].alias("result_value"))).alias("labs"))
    path = f"{output_dir}/release-{uuid.uuid4().hex[:12]}"
    release.write.parquet(path)
    release = spark.read.parquet(path)
    append_log(spark, f"{output_dir}/_exports", {"export": "research", "path": path, "rows": release.count()})
    return release


_STAYS_SQL = f"""{CURRENT_ADMISSIONS_CTE},
s AS (SELECT *, {parsed_date('admission_date')} AS a, {parsed_date('discharge_date')} AS b FROM cur)"""

THIRTY_DAY_READMISSIONS_SQL = f"""
WITH {_STAYS_SQL},
n AS (SELECT s.admission_id, s.patient_id, s.b, s.readmission_flag, o.admission_id AS next_admission_id,
             date_diff('second', s.b, o.a) / 86400.0 AS days_to_next
      FROM s LEFT JOIN s o ON o.patient_id = s.patient_id AND o.admission_id <> s.admission_id AND o.a >= s.b
      QUALIFY row_number() OVER (PARTITION BY s.admission_id ORDER BY o.a NULLS LAST, o.admission_id) = 1),
r AS (SELECT *, CASE WHEN patient_id IS NOT NULL AND b IS NOT NULL THEN coalesce(days_to_next <= 30, false) END AS readmitted,
             readmission_flag <> 0 AS recorded FROM n)
SELECT admission_id, patient_id, next_admission_id, CAST(days_to_next AS DOUBLE) AS days_to_next, readmitted, recorded, readmitted = recorded AS agrees
FROM r
"""

DEPARTMENT_BED_OCCUPANCY_SQL = f"""
WITH {_STAYS_SQL},
l AS (SELECT * FROM risk_scores WHERE model_name = 'los' AND isfinite(score)
      QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY scored_at DESC, score_id DESC) = 1),
d AS (SELECT department, CAST(a AS DATE) AS f, b IS NULL AS predicted,
             greatest(CAST(a AS DATE), CASE WHEN b IS NULL THEN CAST(a AS DATE) + CAST(coalesce(ceil(score), 1) AS INTEGER) - 1 ELSE CAST(b AS DATE) - 1 END) AS u
      FROM s LEFT JOIN l USING (admission_id) WHERE a IS NOT NULL),
x AS (SELECT *, unnest(range(0, u - f + 1)) AS k FROM d)
SELECT department, f + CAST(k AS INTEGER) AS day, count(*) AS occupied, count(*) FILTER (WHERE predicted) AS predicted, count(*) FILTER (WHERE k = 0) AS admitted
FROM x WHERE f + CAST(k AS INTEGER) <= (SELECT max(f) FROM d) GROUP BY 1, 2
"""

CONSENTED_ADMISSIONS_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE}, c AS ({CONSENT_LEDGER_VIEW_SQL})
SELECT count(*) AS rows_released, count(DISTINCT cur.patient_id) AS patients FROM cur JOIN patients USING (patient_id)
WHERE cur.patient_id IN (SELECT patient_id FROM c WHERE purpose = 'research' AND in_force)
"""
