"""Cleaned warehouse tables, silver and gold marts, and data-quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.common import clip, flag_to_bool, nonzero_share, parse_wallclock
from wardlake.operators.latest import current_admissions
from wardlake.plans.sql_common import CURRENT_ADMISSIONS_CTE, parsed_date
from wardlake.sources.lake import Catalog, VersionedTable, commit_table, overwrite_table
from wardlake.sources.tables import Tables

BMI_RANGE = (15.0, 45.0)


# ---------------------------------------------------------------------------
# Cleaning (one function per raw table)

def clean_patients_frame(patients: DataFrame) -> DataFrame:
    """bmi clipped to the plausible range, 0/1 flags to booleans, personal
    contact columns left out."""
    return patients.select(
        "patient_id", "tenant_id", "age", "gender", "blood_type",
        clip(F.col("bmi"), *BMI_RANGE).alias("bmi"), "smoking_status",
        flag_to_bool(F.col("diabetes")).alias("diabetes"),
        flag_to_bool(F.col("hypertension")).alias("hypertension"))


def clean_admissions_frame(admissions: DataFrame) -> DataFrame:
    """Text dates parsed (two formats, else null), 0/1 flags to booleans."""
    return admissions.select(
        "admission_id", "patient_id",
        parse_wallclock(F.col("admission_date")).alias("admission_date"),
        parse_wallclock(F.col("discharge_date")).alias("discharge_date"),
        "department", "admission_type", "length_of_stay",
        *[flag_to_bool(F.col(c)).alias(c) for c in ("icu_required", "readmission_flag",
                                                     "mortality_flag", "sepsis_flag")],
        "tenant_id", "landed_at")


def clean_lab_results_frame(labs: DataFrame) -> DataFrame:
    return labs.withColumn("abnormal_flag", flag_to_bool(F.col("abnormal_flag")))


# Cleaning step of every clinical table (identity where nothing needs fixing:
# timestamps of the other tables already arrive typed).
CLEANERS = {
    "patients": clean_patients_frame,
    "admissions": lambda df: clean_admissions_frame(current_admissions(df)),
    "lab_results": clean_lab_results_frame,
}


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse patient table."""
    return clean_patients_frame(Tables(spark, data_dir)["patients"])


CLEAN_PATIENTS_SQL = """
SELECT patient_id, tenant_id, age, gender, blood_type,
       CASE WHEN bmi IS NULL THEN NULL ELSE least(greatest(bmi, 15), 45) END AS bmi, smoking_status,
       CASE WHEN diabetes IS NULL THEN NULL ELSE diabetes <> 0 END AS diabetes,
       CASE WHEN hypertension IS NULL THEN NULL ELSE hypertension <> 0 END AS hypertension
FROM patients
"""


def silver_admissions_frame(admissions: DataFrame) -> DataFrame:
    return clean_admissions_frame(current_admissions(admissions))


def silver_admissions(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """One cleaned row per admission from its latest landing.  With
    ``lake_dir`` it is committed as the next version of the silver admissions
    table and registered in the lake's table registry."""
    frame = silver_admissions_frame(Tables(spark, data_dir)["admissions"])
    if lake_dir is None:
        return frame
    version, _ = commit_table(spark, Catalog(spark, lake_dir), lake_dir, "silver", "admissions", frame)
    return VersionedTable(spark, f"{lake_dir}/silver/admissions").read(version)


SILVER_ADMISSIONS_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE}
SELECT admission_id, patient_id, {parsed_date('admission_date')} AS admission_date,
       {parsed_date('discharge_date')} AS discharge_date, department, admission_type, length_of_stay,
       CASE WHEN icu_required IS NULL THEN NULL ELSE icu_required <> 0 END AS icu_required,
       CASE WHEN readmission_flag IS NULL THEN NULL ELSE readmission_flag <> 0 END AS readmission_flag,
       CASE WHEN mortality_flag IS NULL THEN NULL ELSE mortality_flag <> 0 END AS mortality_flag,
       CASE WHEN sepsis_flag IS NULL THEN NULL ELSE sepsis_flag <> 0 END AS sepsis_flag,
       tenant_id, landed_at
FROM cur
"""


# ---------------------------------------------------------------------------
# Gold marts

def child_counts(child: DataFrame, name: str) -> DataFrame:
    """Rows per admission_id of a child table (pre-aggregated before joins)."""
    return child.groupBy("admission_id").agg(F.count("*").alias(name))


def admission_summary_frame(admissions: DataFrame, diagnoses: DataFrame, medications: DataFrame,
                            labs: DataFrame) -> DataFrame:
    cur = current_admissions(admissions, ["admission_id", "patient_id", "department",
                                          "admission_type", "length_of_stay"])
    out = cur
    for child, name in ((diagnoses, "diagnosis_count"), (medications, "medication_count"),
                        (labs, "lab_count")):
        out = out.join(child_counts(child, name), "admission_id", "left")
    return out.select("admission_id", "patient_id", "department", "admission_type", "length_of_stay",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("diagnosis_count", "medication_count", "lab_count")])


def gold_admission_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per current admission with its diagnosis, medication and lab
    counts (0 when none); with ``output_dir`` written there as the gold
    admission_summary table, replacing the previous run."""
    t = Tables(spark, data_dir)
    out = admission_summary_frame(t["admissions"], t["diagnoses"], t["medications"], t["lab_results"])
    return overwrite_table(spark, out, f"{output_dir}/admission_summary") if output_dir else out


GOLD_ADMISSION_SUMMARY_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE},
d AS (SELECT admission_id, count(*) n FROM diagnoses GROUP BY 1),
m AS (SELECT admission_id, count(*) n FROM medications GROUP BY 1),
l AS (SELECT admission_id, count(*) n FROM lab_results GROUP BY 1)
SELECT cur.admission_id, patient_id, department, admission_type, length_of_stay,
       coalesce(d.n, 0) AS diagnosis_count, coalesce(m.n, 0) AS medication_count, coalesce(l.n, 0) AS lab_count
FROM cur LEFT JOIN d USING (admission_id) LEFT JOIN m USING (admission_id) LEFT JOIN l USING (admission_id)
"""


def department_stats_frame(admissions: DataFrame) -> DataFrame:
    cur = current_admissions(admissions, ["admission_id", "department", "length_of_stay",
                                          "readmission_flag"])
    return cur.groupBy("department").agg(
        F.count("*").alias("admissions"), F.avg("length_of_stay").alias("avg_length_of_stay"),
        nonzero_share(F.col("readmission_flag")).alias("readmission_rate"))


def gold_department_stats(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Admissions, mean stay and readmission rate per department as stored;
    with ``output_dir`` written there as the gold department_stats table."""
    out = department_stats_frame(Tables(spark, data_dir)["admissions"])
    return overwrite_table(spark, out, f"{output_dir}/department_stats") if output_dir else out


GOLD_DEPARTMENT_STATS_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE}
SELECT department, count(*) AS admissions, avg(length_of_stay) AS avg_length_of_stay,
       avg(CASE WHEN readmission_flag IS NULL THEN NULL WHEN readmission_flag <> 0 THEN 1.0 ELSE 0.0 END)
           AS readmission_rate
FROM cur GROUP BY department
"""


# ---------------------------------------------------------------------------
# Data quality

def quality_counts(patients: DataFrame, admissions: DataFrame, as_of: str) -> DataFrame:
    """Post-load quality counts over current admissions in one aggregate.

    The orphan test is a left join to the distinct patient ids (a semi-join
    shape), evaluated in the same pass as the other checks.
    """
    cur = current_admissions(admissions, ["admission_id", "patient_id", "admission_date",
                                          "length_of_stay", "department"])
    known = patients.select("patient_id").distinct().withColumn("_known", F.lit(True))
    x = cur.join(known, "patient_id", "left")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    checks: list[tuple[str, Column]] = [
        ("orphan_admissions", F.col("patient_id").isNull() | F.col("_known").isNull()),
        ("future_admission_dates", parse_wallclock(F.col("admission_date")) > as_of_ts),
        ("null_patient_id", F.col("patient_id").isNull()),
        ("negative_length_of_stay", F.col("length_of_stay") < 0),
        ("null_department", F.col("department").isNull()),
    ]
    agg = x.agg(*[F.count_if(c).alias(n) for n, c in checks])
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("row_count")) for n, _ in checks])
    return (agg.select(F.explode(rows).alias("r"))
            .select("r.check_name", "r.row_count", (F.col("r.row_count") == 0).alias("passed")))


def data_quality_checks(spark: SparkSession, data_dir: str,
                        as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Orphans, future-dated rows, null patients, negative stays, null
    departments among current admissions."""
    t = Tables(spark, data_dir)
    return quality_counts(t["patients"], t["admissions"], as_of)


DATA_QUALITY_CHECKS_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE},
c AS (SELECT
  count(*) FILTER (WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM patients
                                                                  WHERE patient_id IS NOT NULL)) AS a,
  count(*) FILTER (WHERE {parsed_date('admission_date')} > TIMESTAMP '2025-01-01 00:00:00') AS b,
  count(*) FILTER (WHERE patient_id IS NULL) AS c,
  count(*) FILTER (WHERE length_of_stay < 0) AS d,
  count(*) FILTER (WHERE department IS NULL) AS e FROM cur)
SELECT 'orphan_admissions' AS check_name, a AS row_count, a = 0 AS passed FROM c
UNION ALL SELECT 'future_admission_dates', b, b = 0 FROM c
UNION ALL SELECT 'null_patient_id', c, c = 0 FROM c
UNION ALL SELECT 'negative_length_of_stay', d, d = 0 FROM c
UNION ALL SELECT 'null_department', e, e = 0 FROM c
"""

# Validation rules per raw table: (rule, column, argument).
PATIENT_COLUMNS = ["patient_id", "age", "gender", "blood_type", "bmi", "smoking_status", "diabetes",
                   "hypertension"]
VALIDATION_RULES = {
    "patients": [("columns_match", "*", PATIENT_COLUMNS), ("not_null", "patient_id", None),
                 ("unique", "patient_id", None), ("between", "age", (0, 150, 1.0)),
                 ("in_set", "gender", (["M", "F", "O"], 0.95))],
    "admissions": [("not_null", "admission_id", None), ("not_null", "patient_id", None),
                   ("unique", "admission_id", None), ("between", "length_of_stay", (0, 365, 0.99))],
    "diagnoses": [("not_null", "diagnosis_id", None), ("not_null", "admission_id", None),
                  ("not_null", "icd_code", None), ("unique", "diagnosis_id", None)],
    "medications": [("not_null", "medication_id", None), ("not_null", "admission_id", None),
                    ("unique", "medication_id", None)],
    "lab_results": [("not_null", "lab_id", None), ("not_null", "admission_id", None),
                    ("unique", "lab_id", None)],
}


def validate_table(df: DataFrame, table: str) -> DataFrame:
    """Rule results of one table: all row rules in one aggregate; uniqueness
    from a per-key count (every copy of a repeated key fails)."""
    rules = VALIDATION_RULES[table]
    aggs, rows = [], []
    for i, (rule, col, arg) in enumerate(rules):
        name = f"r{i}"
        if rule == "columns_match":
            failed = F.lit(0 if list(df.columns) == list(arg) else 1).cast("bigint")
            rows.append((rule, col, failed, failed == 0))
        elif rule == "not_null":
            aggs.append(F.count_if(F.col(col).isNull()).alias(name))
            rows.append((rule, col, F.col(name), F.col(name) == 0))
        elif rule == "unique":
            continue
        elif rule in ("between", "in_set"):
            c = F.col(col)
            inside = c.between(arg[0], arg[1]) if rule == "between" else c.isin(arg[0])
            mostly = arg[2] if rule == "between" else arg[1]
            aggs += [F.count_if(c.isNotNull() & ~inside).alias(name),
                     F.count(c).alias(name + "_nn")]
            ok = F.when(F.col(name + "_nn") == 0, F.lit(True)).otherwise(
                (F.col(name + "_nn") - F.col(name)) / F.col(name + "_nn") >= mostly) \
                if mostly < 1.0 else F.col(name) == 0
            rows.append((rule, col, F.col(name), ok))
    base = df.agg(*aggs) if aggs else df.agg(F.count("*").alias("_n"))
    parts = [base.select(F.lit(table).alias("table_name"), F.lit(r).alias("rule"), F.lit(c).alias("column_name"),
                         f.cast("bigint").alias("failed"), ok.alias("success")) for r, c, f, ok in rows]
    for rule, col, _ in rules:
        if rule == "unique":
            dup = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_c"))
                   .agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).alias("failed")))
            parts.append(dup.select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                                    F.lit(col).alias("column_name"), F.col("failed").cast("bigint"),
                                    (F.col("failed") == 0).alias("success")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_frame(t: Tables) -> DataFrame:
    out = None
    for table in VALIDATION_RULES:
        part = validate_table(t[table], table)
        out = part if out is None else out.unionByName(part)
    ok = out.groupBy("table_name").agg(F.min(F.col("success").cast("int")).alias("_ok"))
    return out.join(ok, "table_name").withColumn("table_ok", F.col("_ok") == 1).drop("_ok")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality rule results per table and rule, with a verdict per table."""
    return validation_frame(Tables(spark, data_dir))


def failed_tables(report: DataFrame) -> list[str]:
    """Tables failing validation (the load gate); a small driver-side list."""
    return sorted(r.table_name for r in
                  report.where(~F.col("table_ok")).select("table_name").distinct().collect())


def _validation_sql() -> str:
    parts = []
    for table, rules in VALIDATION_RULES.items():
        for rule, col, arg in rules:
            if rule == "columns_match":
                cols = ", ".join(f"'{c}'" for c in arg)
                parts.append(f"SELECT '{table}' AS table_name, 'columns_match' AS rule, '*' AS column_name, "
                             f"CAST(CASE WHEN (SELECT list(column_name ORDER BY ordinal_position) FROM "
                             f"information_schema.columns WHERE table_name = '{table}') = [{cols}] THEN 0 ELSE 1 "
                             f"END AS BIGINT) AS failed, NULL AS mostly, NULL AS nn")
            elif rule == "not_null":
                parts.append(f"SELECT '{table}', 'not_null', '{col}', count(*) FILTER (WHERE {col} IS NULL), "
                             f"NULL, NULL FROM {table}")
            elif rule == "unique":
                parts.append(f"SELECT '{table}', 'unique', '{col}', coalesce(sum(c) FILTER (WHERE c > 1), 0), "
                             f"NULL, NULL FROM (SELECT count(*) c FROM {table} WHERE {col} IS NOT NULL "
                             f"GROUP BY {col})")
            elif rule == "between":
                parts.append(f"SELECT '{table}', 'between', '{col}', count(*) FILTER (WHERE {col} IS NOT NULL "
                             f"AND NOT ({col} BETWEEN {arg[0]} AND {arg[1]})), {arg[2]}, count({col}) FROM {table}")
            else:
                vals = ", ".join(f"'{v}'" for v in arg[0])
                parts.append(f"SELECT '{table}', 'in_set', '{col}', count(*) FILTER (WHERE {col} IS NOT NULL "
                             f"AND {col} NOT IN ({vals})), {arg[1]}, count({col}) FROM {table}")
    body = "\nUNION ALL ".join(parts)
    return f"""WITH r AS ({body}),
s AS (SELECT table_name, rule, column_name, CAST(failed AS BIGINT) AS failed,
             CASE WHEN mostly IS NULL OR mostly >= 1.0 THEN failed = 0
                  WHEN nn = 0 THEN TRUE ELSE (nn - failed) / nn >= mostly END AS success FROM r)
SELECT *, bool_and(success) OVER (PARTITION BY table_name) AS table_ok FROM s"""


VALIDATION_REPORT_SQL = _validation_sql()
