"""Aggregates behind the dashboard pages and the analytics API.

Every report is one lazy plan over the raw tables: current admission records
are derived with a hash aggregate, children are pre-aggregated before any
join, and multi-part reports are assembled by ``union`` + one global aggregate
instead of joining one-row frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.common import (nonzero_share, parse_wallclock, right_closed_band,
                                       round_half_up)
from wardlake.operators.latest import current_admissions, latest_score
from wardlake.operators.stats import crosstab, equal_width_histogram
from wardlake.plans.sql_common import CURRENT_ADMISSIONS_CTE, parsed_date
from wardlake.sources.lake import archive_rows
from wardlake.sources.tables import CLINICAL_TABLES, Tables


def _tag_union(parts: Sequence[tuple[str, DataFrame, dict[str, Column]]],
               columns: dict[str, str]) -> DataFrame:
    """Union of tagged narrow projections sharing one column set.

    Each part supplies some of ``columns`` (name -> SQL type); the others are
    typed nulls.  A single global aggregate over the result then computes all
    figures of a one-row report in one pass.
    """
    frames = []
    for tag, df, cols in parts:
        sel = [F.lit(tag).alias("_tag")]
        for name, dtype in columns.items():
            sel.append((cols[name] if name in cols else F.lit(None)).cast(dtype).alias(name))
        frames.append(df.select(*sel))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _is(tag: str) -> Column:
    return F.col("_tag") == F.lit(tag)


# ---------------------------------------------------------------------------
# Overview page and analytics API

def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the overview page in one row."""
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "readmission_flag", "icu_required",
                                               "mortality_flag", "length_of_stay", "department"])
    one = {}
    u = _tag_union([
        ("patients", t["patients"], one),
        ("admissions", cur, {"readmission_flag": F.col("readmission_flag"),
                             "icu_required": F.col("icu_required"),
                             "mortality_flag": F.col("mortality_flag"),
                             "length_of_stay": F.col("length_of_stay"),
                             "department": F.col("department")}),
        ("diagnoses", t["diagnoses"], one),
        ("medications", t["medications"], one),
        ("lab_results", t["lab_results"], one),
    ], {"readmission_flag": "int", "icu_required": "int", "mortality_flag": "int",
        "length_of_stay": "int", "department": "string"})

    def pct(flag: str) -> Column:
        return F.coalesce(round_half_up(nonzero_share(F.col(flag)) * 100, 1), F.lit(0.0))

    return u.agg(
        F.count_if(_is("patients")).alias("total_patients"),
        F.count_if(_is("admissions")).alias("total_admissions"),
        F.count_if(_is("diagnoses")).alias("total_diagnoses"),
        F.count_if(_is("medications")).alias("total_medications"),
        F.count_if(_is("lab_results")).alias("total_lab_results"),
        pct("readmission_flag").alias("readmission_rate_pct"),
        pct("icu_required").alias("icu_rate_pct"),
        pct("mortality_flag").alias("mortality_rate_pct"),
        F.coalesce(round_half_up(F.avg("length_of_stay"), 1), F.lit(0.0)).alias("avg_length_of_stay"),
        F.count_distinct("department").alias("departments"),
    )


KPI_OVERVIEW_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE}
SELECT (SELECT count(*) FROM patients) AS total_patients,
       (SELECT count(*) FROM cur) AS total_admissions,
       (SELECT count(*) FROM diagnoses) AS total_diagnoses,
       (SELECT count(*) FROM medications) AS total_medications,
       (SELECT count(*) FROM lab_results) AS total_lab_results,
       coalesce(round(100.0 * avg(CASE WHEN readmission_flag IS NULL THEN NULL
                                       WHEN readmission_flag <> 0 THEN 1.0 ELSE 0.0 END), 1), 0) AS readmission_rate_pct,
       coalesce(round(100.0 * avg(CASE WHEN icu_required IS NULL THEN NULL
                                       WHEN icu_required <> 0 THEN 1.0 ELSE 0.0 END), 1), 0) AS icu_rate_pct,
       coalesce(round(100.0 * avg(CASE WHEN mortality_flag IS NULL THEN NULL
                                       WHEN mortality_flag <> 0 THEN 1.0 ELSE 0.0 END), 1), 0) AS mortality_rate_pct,
       coalesce(round(avg(length_of_stay), 1), 0) AS avg_length_of_stay,
       count(DISTINCT department) AS departments
FROM cur
"""


def analytics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics API summary: totals, readmission rate, mean stay and the
    admissions per department (count desc, then name asc, null last)."""
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "readmission_flag",
                                               "length_of_stay", "department"])
    dept = cur.groupBy("department").agg(F.count("*").alias("n"))
    u = _tag_union([
        ("patients", t["patients"], {}),
        ("admissions", cur, {"readmission_flag": F.col("readmission_flag"),
                             "length_of_stay": F.col("length_of_stay")}),
        ("dept", dept, {"department": F.col("department"), "n": F.col("n")}),
    ], {"readmission_flag": "int", "length_of_stay": "int", "department": "string", "n": "bigint"})
    entry = F.when(_is("dept"), F.struct(
        (-F.col("n")).alias("k1"), F.col("department").isNull().alias("k2"),
        F.col("department").alias("department"), F.col("n").alias("admissions")))
    agg = u.agg(
        F.count_if(_is("patients")).alias("total_patients"),
        F.count_if(_is("admissions")).alias("total_admissions"),
        F.coalesce(round_half_up(nonzero_share(F.col("readmission_flag")), 4),
                   F.lit(0.0)).alias("readmission_rate"),
        F.coalesce(round_half_up(F.avg("length_of_stay"), 2), F.lit(0.0)).alias("avg_length_of_stay"),
        F.sort_array(F.collect_list(entry)).alias("_depts"),
    )
    return agg.select(
        "total_patients", "total_admissions", "readmission_rate", "avg_length_of_stay",
        F.transform("_depts", lambda e: F.struct(e["department"].alias("department"),
                                                 e["admissions"].alias("admissions")))
        .alias("by_department"))


ANALYTICS_SUMMARY_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE},
dept AS (SELECT department, count(*) AS n FROM cur GROUP BY department)
SELECT (SELECT count(*) FROM patients) AS total_patients,
       (SELECT count(*) FROM cur) AS total_admissions,
       (SELECT coalesce(round(avg(CASE WHEN readmission_flag IS NULL THEN NULL
                                       WHEN readmission_flag <> 0 THEN 1.0 ELSE 0.0 END), 4), 0) FROM cur) AS readmission_rate,
       (SELECT coalesce(round(avg(length_of_stay), 2), 0) FROM cur) AS avg_length_of_stay,
       (SELECT list({{'department': department, 'admissions': n}}
                    ORDER BY n DESC, department ASC NULLS LAST) FROM dept) AS by_department
"""


# ---------------------------------------------------------------------------
# Chart data

# Dimensions of the category charts: (table, column).
CATEGORY_DIMENSIONS = [
    ("admissions", "department"), ("admissions", "admission_type"), ("admissions", "length_of_stay"),
    ("diagnoses", "icd_code"), ("diagnoses", "diagnosis_description"),
    ("diagnoses", "primary_diagnosis"),
    ("medications", "medication_name"), ("medications", "frequency"),
    ("lab_results", "test_name"), ("lab_results", "abnormal_flag"),
    ("patients", "gender"), ("patients", "smoking_status"), ("patients", "blood_type"),
]


def _value_text(df: DataFrame, column: str) -> Column:
    dtype = dict(df.dtypes)[column]
    c = F.col(column)
    if dtype == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of every categorical chart column, ranked per column.

    Each table is scanned once: its chart columns are unpivoted into
    (dimension, value) pairs and counted by one aggregate.
    """
    t = Tables(spark, data_dir)
    frames = {"admissions": current_admissions(t["admissions"])}
    parts = []
    for table in dict.fromkeys(tb for tb, _ in CATEGORY_DIMENSIONS):
        df = frames[table] if table in frames else t[table]
        cols = [c for tb, c in CATEGORY_DIMENSIONS if tb == table]
        pairs = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("dimension"),
                                   _value_text(df, c).alias("value")) for c in cols])
        parts.append(df.select(F.explode(pairs).alias("p")).select("p.*"))
    pairs_df = parts[0]
    for p in parts[1:]:
        pairs_df = pairs_df.unionByName(p)
    counts = (pairs_df.where(F.col("value").isNotNull())
              .groupBy("dimension", "value").agg(F.count("*").alias("n")))
    w = Window.partitionBy("dimension").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def _category_sql() -> str:
    parts = []
    for table, col in CATEGORY_DIMENSIONS:
        src = "cur" if table == "admissions" else table
        val = f"CAST({col} AS VARCHAR)"
        parts.append(f"SELECT '{table}.{col}' AS dimension, {val} AS value, count(*) AS n "
                     f"FROM {src} WHERE {col} IS NOT NULL GROUP BY {col}")
    body = "\nUNION ALL ".join(parts)
    return (f"WITH {CURRENT_ADMISSIONS_CTE}, c AS ({body})\n"
            "SELECT dimension, value, n, CAST(row_number() OVER (PARTITION BY dimension "
            "ORDER BY n DESC, value ASC) AS INTEGER) AS rank FROM c")


CATEGORY_FREQUENCIES_SQL = _category_sql()


def group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rates by group for the admissions and laboratory pages."""
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "department", "admission_type",
                                               "readmission_flag", "icu_required"])
    measures = F.array(
        F.struct(F.lit("readmission_by_department").alias("measure"),
                 F.col("department").alias("g"), F.col("readmission_flag").alias("flag")),
        F.struct(F.lit("icu_by_department").alias("measure"),
                 F.col("department").alias("g"), F.col("icu_required").alias("flag")),
        F.struct(F.lit("icu_by_type").alias("measure"),
                 F.col("admission_type").alias("g"), F.col("icu_required").alias("flag")))
    adm = cur.select(F.explode(measures).alias("m")).select("m.*")
    lab = t["lab_results"].select(F.lit("abnormal_by_test").alias("measure"),
                                  F.col("test_name").alias("g"),
                                  F.col("abnormal_flag").alias("flag"))
    rows = adm.unionByName(lab).where(F.col("g").isNotNull() & F.col("flag").isNotNull())
    return (rows.groupBy("measure", F.col("g").alias("group_value"))
            .agg(F.count("*").alias("n"), nonzero_share(F.col("flag")).alias("_s"))
            .select("measure", "group_value", "n",
                    round_half_up(F.col("_s") * 100, 1).alias("rate_pct")))


def _rate_sql(measure: str, src: str, group: str, flag: str) -> str:
    return (f"SELECT '{measure}' AS measure, {group} AS group_value, count(*) AS n, "
            f"round(100.0 * avg(CASE WHEN {flag} <> 0 THEN 1.0 ELSE 0.0 END), 1) AS rate_pct "
            f"FROM {src} WHERE {group} IS NOT NULL AND {flag} IS NOT NULL GROUP BY {group}")


GROUP_RATES_SQL = (f"WITH {CURRENT_ADMISSIONS_CTE}\n" + "\nUNION ALL ".join([
    _rate_sql("readmission_by_department", "cur", "department", "readmission_flag"),
    _rate_sql("icu_by_department", "cur", "department", "icu_required"),
    _rate_sql("icu_by_type", "cur", "admission_type", "icu_required"),
    _rate_sql("abnormal_by_test", "lab_results", "test_name", "abnormal_flag"),
]))


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department x admission type and diabetes x hypertension, zeros filled."""
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "department", "admission_type"])
    a = crosstab(cur, "department", "admission_type", "department_by_type")
    b = crosstab(t["patients"], "diabetes", "hypertension", "diabetes_by_hypertension")
    return a.unionByName(b)


def _crosstab_sql(name: str, src: str, r: str, c: str) -> str:
    return f"""SELECT '{name}' AS table_name, rv.v AS row_value, cv.v AS col_value,
       coalesce(cnt.n, 0) AS n
FROM (SELECT DISTINCT CAST({r} AS VARCHAR) v FROM {src} WHERE {r} IS NOT NULL AND {c} IS NOT NULL) rv
CROSS JOIN (SELECT DISTINCT CAST({c} AS VARCHAR) v FROM {src} WHERE {r} IS NOT NULL AND {c} IS NOT NULL) cv
LEFT JOIN (SELECT CAST({r} AS VARCHAR) r, CAST({c} AS VARCHAR) c, count(*) n FROM {src}
           WHERE {r} IS NOT NULL AND {c} IS NOT NULL GROUP BY 1, 2) cnt
  ON cnt.r = rv.v AND cnt.c = cv.v"""


CONTINGENCY_TABLES_SQL = (f"WITH {CURRENT_ADMISSIONS_CTE}\n"
                          + _crosstab_sql("department_by_type", "cur", "department", "admission_type")
                          + "\nUNION ALL\n"
                          + _crosstab_sql("diabetes_by_hypertension", "patients", "diabetes",
                                          "hypertension"))


def los_box_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five-number summary of length of stay per department.

    ``percentile`` keeps a value->count map per group, so its memory grows with
    the distinct stays of a department (hundreds), not with its rows.
    """
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "department", "length_of_stay"])
    q = F.percentile(F.col("length_of_stay"), F.array(*[F.lit(x) for x in (0.0, 0.25, 0.5, 0.75, 1.0)]))
    out = (cur.where(F.col("department").isNotNull() & F.col("length_of_stay").isNotNull())
           .groupBy("department").agg(F.count("*").alias("n"), q.alias("q")))
    return out.select("department", "n", *[F.col("q")[i].alias(f"p{p}")
                                           for i, p in enumerate((0, 25, 50, 75, 100))])


LOS_BOX_BY_DEPARTMENT_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE}
SELECT department, count(*) AS n,
       quantile_cont(length_of_stay, 0.0) AS p0, quantile_cont(length_of_stay, 0.25) AS p25,
       quantile_cont(length_of_stay, 0.5) AS p50, quantile_cont(length_of_stay, 0.75) AS p75,
       quantile_cont(length_of_stay, 1.0) AS p100
FROM cur WHERE department IS NOT NULL AND length_of_stay IS NOT NULL GROUP BY department
"""


def los_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate stay quantiles per department and admission month.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1 / accuracy), so the full landed history needs no sort per group.
    """
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "department", "length_of_stay",
                                               "admission_date"])
    month = F.trunc(parse_wallclock(F.col("admission_date")).cast("date"), "month")
    qs = F.percentile_approx("length_of_stay", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = (cur.where(F.col("department").isNotNull() & F.col("length_of_stay").isNotNull())
           .withColumn("month", month).where(F.col("month").isNotNull())
           .groupBy("department", "month").agg(F.count("*").alias("n"), qs.alias("q")))
    return out.select("department", "month", "n",
                      *[F.col("q")[i].cast("int").alias(n) for i, n in
                        enumerate(("q25", "q50", "q75", "q95"))])


def lab_value_histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Equal-width histogram of result values per lab test."""
    t = Tables(spark, data_dir)
    return equal_width_histogram(t["lab_results"], "test_name", "result_value", bins)


LAB_VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT test_name, result_value AS x FROM lab_results WHERE result_value IS NOT NULL),
b AS (SELECT test_name, min(x) lo, max(x) hi FROM v GROUP BY test_name),
g AS (SELECT test_name, lo, hi, CAST(i AS INTEGER) AS bin FROM b, range(25) r(i)),
c AS (SELECT v.test_name,
             CASE WHEN b.hi = b.lo THEN 0
                  ELSE least(CAST(floor((x - lo) / ((hi - lo) / 25.0)) AS INTEGER), 24) END AS bin,
             count(*) n
      FROM v JOIN b USING (test_name) GROUP BY 1, 2)
SELECT g.test_name, g.bin, lo + g.bin * ((hi - lo) / 25.0) AS lower,
       lo + g.bin * ((hi - lo) / 25.0) + (hi - lo) / 25.0 AS upper, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.test_name = c.test_name AND g.bin = c.bin
"""


def top_codes_by_department(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Department breakdown of the most frequent diagnosis codes and drugs.

    The top codes are a ``limit`` over aggregated counts (at most ``top`` rows,
    safe to broadcast); child rows are filtered by them before the join with
    current admissions.
    """
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "department"])
    out = None
    for kind, table, col in (("diagnosis", "diagnoses", "icd_code"),
                             ("medication", "medications", "medication_name")):
        rows = t[table].where(F.col(col).isNotNull()).select("admission_id", F.col(col).alias("code"))
        best = (rows.groupBy("code").count()
                .orderBy(F.col("count").desc(), F.col("code").asc()).limit(top).select("code"))
        kept = rows.join(F.broadcast(best), "code", "left_semi")
        part = (kept.join(cur, "admission_id")
                .groupBy("department", "code").agg(F.count("*").alias("n"))
                .select(F.lit(kind).alias("kind"), "department", "code", "n"))
        out = part if out is None else out.unionByName(part)
    return out


def _top_sql(kind: str, table: str, col: str) -> str:
    return f"""SELECT '{kind}' AS kind, cur.department, x.{col} AS code, count(*) AS n
FROM {table} x JOIN cur ON x.admission_id = cur.admission_id
WHERE x.{col} IN (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}
                  ORDER BY count(*) DESC, {col} ASC LIMIT 5)
GROUP BY cur.department, x.{col}"""


TOP_CODES_BY_DEPARTMENT_SQL = (f"WITH {CURRENT_ADMISSIONS_CTE}\n"
                               + _top_sql("diagnosis", "diagnoses", "icd_code")
                               + "\nUNION ALL\n"
                               + _top_sql("medication", "medications", "medication_name"))


def monthly_admission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions and emergency admissions per calendar month."""
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "admission_date", "admission_type"])
    month = F.date_format(parse_wallclock(F.col("admission_date")), "yyyy-MM")
    return (cur.withColumn("admission_month", month).where(F.col("admission_month").isNotNull())
            .groupBy("admission_month")
            .agg(F.count("*").alias("admissions"),
                 F.count_if(F.col("admission_type") == "Emergency").alias("emergency")))


MONTHLY_ADMISSION_TREND_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE}
SELECT strftime({parsed_date('admission_date')}, '%Y-%m') AS admission_month,
       count(*) AS admissions,
       count(*) FILTER (WHERE admission_type = 'Emergency') AS emergency
FROM cur WHERE {parsed_date('admission_date')} IS NOT NULL GROUP BY 1
"""


def child_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary cards of the diagnosis, medication and laboratory pages."""
    t = Tables(spark, data_dir)
    out = None
    for table, col in (("diagnoses", "icd_code"), ("medications", "medication_name"),
                       ("lab_results", "test_name")):
        part = t[table].agg(F.count("*").alias("n_rows"),
                            F.count_distinct("admission_id").alias("n_admissions"),
                            F.count_distinct(col).alias("n_distinct"))
        part = part.select(F.lit(table).alias("table_name"), "n_rows", "n_admissions",
                           F.when(F.col("n_admissions") > 0,
                                  F.col("n_rows") / F.col("n_admissions")).alias("mean_per_admission"),
                           "n_distinct")
        out = part if out is None else out.unionByName(part)
    return out


CHILD_TABLE_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{tb}' AS table_name, count(*) AS n_rows, count(DISTINCT admission_id) AS n_admissions,
       CASE WHEN count(DISTINCT admission_id) > 0
            THEN count(*) / count(DISTINCT admission_id) END AS mean_per_admission,
       count(DISTINCT {col}) AS n_distinct FROM {tb}"""
    for tb, col in (("diagnoses", "icd_code"), ("medications", "medication_name"),
                    ("lab_results", "test_name")))


def patient_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital use per patient over its current admissions (0 when none)."""
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "patient_id", "length_of_stay",
                                               "icu_required", "readmission_flag"])
    use = (cur.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
           .agg(F.count("*").alias("total_admissions"),
                F.avg("length_of_stay").alias("avg_length_of_stay"),
                nonzero_share(F.col("icu_required")).alias("icu_rate"),
                nonzero_share(F.col("readmission_flag")).alias("readmission_rate")))
    return (t["patients"].select("patient_id").join(use, "patient_id", "left")
            .select("patient_id",
                    F.coalesce("total_admissions", F.lit(0)).cast("bigint").alias("total_admissions"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c)
                      for c in ("avg_length_of_stay", "icu_rate", "readmission_rate")]))


PATIENT_UTILISATION_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE},
u AS (SELECT patient_id, count(*) AS n, avg(length_of_stay) AS los,
             avg(CASE WHEN icu_required IS NULL THEN NULL WHEN icu_required <> 0 THEN 1.0 ELSE 0.0 END) AS icu,
             avg(CASE WHEN readmission_flag IS NULL THEN NULL WHEN readmission_flag <> 0 THEN 1.0 ELSE 0.0 END) AS re
      FROM cur WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT p.patient_id, coalesce(u.n, 0) AS total_admissions, coalesce(u.los, 0) AS avg_length_of_stay,
       coalesce(u.icu, 0) AS icu_rate, coalesce(u.re, 0) AS readmission_rate
FROM patients p LEFT JOIN u ON p.patient_id = u.patient_id
"""

# Right-closed (lo, hi] bands of the patient and risk pages.
AGE_BANDS = [(0, 30, "<30"), (30, 45, "30-45"), (45, 60, "45-60"), (60, 75, "60-75"),
             (75, 100, "75+")]
RISK_BANDS = [(0.0, 0.3, "خیلی کم"), (0.3, 0.5, "کم"), (0.5, 0.7, "متوسط"),
              (0.7, 0.9, "بالا"), (0.9, 1.0, "بحرانی")]


def age_and_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per age band and admissions per readmission-risk band; every
    band is reported, empty ones with n = 0."""
    t = Tables(spark, data_dir)
    ages = t["patients"].select(F.lit("age").alias("band_kind"),
                                right_closed_band(F.col("age"), AGE_BANDS).alias("band"))
    risk = latest_score(t["risk_scores"], "readmission").select(
        F.lit("risk").alias("band_kind"),
        right_closed_band(F.col("score"), RISK_BANDS).alias("band"))
    counts = (ages.unionByName(risk).where(F.col("band").isNotNull())
              .groupBy("band_kind", "band").agg(F.count("*").alias("n")))
    bands = spark.createDataFrame(
        [("age", b[2]) for b in AGE_BANDS] + [("risk", b[2]) for b in RISK_BANDS],
        "band_kind string, band string")
    return (bands.join(counts, ["band_kind", "band"], "left")
            .select("band_kind", "band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _band_case(col: str, bands) -> str:
    whens = " ".join(f"WHEN {col} > {lo} AND {col} <= {hi} THEN '{label}'" for lo, hi, label in bands)
    return f"CASE {whens} END"


AGE_AND_RISK_BANDS_SQL = f"""
WITH r AS (SELECT score FROM risk_scores WHERE model_name = 'readmission' AND score IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY scored_at DESC, score_id DESC) = 1),
c AS (SELECT 'age' AS band_kind, {_band_case('age', AGE_BANDS)} AS band FROM patients
      UNION ALL SELECT 'risk', {_band_case('score', RISK_BANDS)} FROM r),
bands AS (SELECT * FROM (VALUES {", ".join(f"('age', '{b[2]}')" for b in AGE_BANDS)},
                                {", ".join(f"('risk', '{b[2]}')" for b in RISK_BANDS)}) v(band_kind, band))
SELECT bands.band_kind, bands.band, count(c.band) AS n
FROM bands LEFT JOIN c ON bands.band_kind = c.band_kind AND bands.band = c.band
GROUP BY 1, 2
"""


def dashboard_filter_cascade(spark: SparkSession, data_dir: str,
                             departments: Sequence[str] = (), genders: Sequence[str] = (),
                             admission_types: Sequence[str] = ()) -> DataFrame:
    """Rows kept in each table by the sidebar filter (empty list = no filter).

    The kept admissions cascade to the other tables with semi joins on the
    admission and patient keys; no key set is collected to the driver.
    """
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "patient_id", "department",
                                               "admission_type"])
    master = cur.join(t["patients"].select("patient_id", "gender"), "patient_id", "left")
    cond = F.lit(True)
    for col, values in (("department", departments), ("gender", genders),
                        ("admission_type", admission_types)):
        if values:
            cond = cond & F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    kept = master.where(cond).select("admission_id", "patient_id")
    ids = kept.select("admission_id")
    parts = [("admissions", kept),
             ("patients", t["patients"].join(kept.select("patient_id"), "patient_id", "left_semi"))]
    for table in ("diagnoses", "medications", "lab_results"):
        parts.append((table, t[table].join(ids, "admission_id", "left_semi")))
    out = None
    for name, df in parts:
        part = df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out


DASHBOARD_FILTER_CASCADE_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE},
kept AS (SELECT cur.admission_id, cur.patient_id FROM cur LEFT JOIN patients p ON cur.patient_id = p.patient_id)
SELECT 'admissions' AS table_name, count(*) AS n_rows FROM kept
UNION ALL SELECT 'patients', count(*) FROM patients WHERE patient_id IN (SELECT patient_id FROM kept)
UNION ALL SELECT 'diagnoses', count(*) FROM diagnoses WHERE admission_id IN (SELECT admission_id FROM kept)
UNION ALL SELECT 'medications', count(*) FROM medications WHERE admission_id IN (SELECT admission_id FROM kept)
UNION ALL SELECT 'lab_results', count(*) FROM lab_results WHERE admission_id IN (SELECT admission_id FROM kept)
"""


def patient_record_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient with its current admissions, newest first."""
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "patient_id", "admission_date",
                                               "department", "length_of_stay"])
    entry = F.struct(F.col("admission_id").alias("admission_id"),
                     parse_wallclock(F.col("admission_date")).alias("admission_date"),
                     F.col("department").alias("department"),
                     F.col("length_of_stay").alias("length_of_stay"))

    def newest_first(a: Column, b: Column) -> Column:
        by_id = F.when(a["admission_id"] < b["admission_id"], -1) \
            .when(a["admission_id"] > b["admission_id"], 1).otherwise(0)
        da, db = a["admission_date"], b["admission_date"]
        return (F.when(da.isNull() & db.isNull(), by_id).when(da.isNull(), 1).when(db.isNull(), -1)
                .when(da > db, -1).when(da < db, 1).otherwise(by_id))

    per = (cur.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
           .agg(F.array_sort(F.collect_list(entry), newest_first).alias("admissions")))
    empty = F.array().cast(per.schema["admissions"].dataType)
    return (t["patients"].select("patient_id", "age", "gender").join(per, "patient_id", "left")
            .select("patient_id", "age", "gender",
                    F.coalesce(F.col("admissions"), empty).alias("admissions")))


PATIENT_RECORD_VIEW_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE},
a AS (SELECT patient_id, list({{'admission_id': admission_id,
                                'admission_date': {parsed_date('admission_date')},
                                'department': department, 'length_of_stay': length_of_stay}}
                              ORDER BY {parsed_date('admission_date')} DESC NULLS LAST, admission_id ASC) AS adm
      FROM cur WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT p.patient_id, p.age, p.gender, coalesce(a.adm, []) AS admissions
FROM patients p LEFT JOIN a ON p.patient_id = a.patient_id
"""


def monthly_distinct_patients_approx(spark: SparkSession, data_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Admissions (exact) and distinct patients (HyperLogLog++, relative
    standard deviation ``rsd``) per tenant and admission month."""
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "patient_id", "tenant_id",
                                               "admission_date"])
    month = F.trunc(parse_wallclock(F.col("admission_date")).cast("date"), "month")
    return (cur.where(F.col("patient_id").isNotNull()).withColumn("month", month)
            .where(F.col("month").isNotNull())
            .groupBy("tenant_id", "month")
            .agg(F.count("*").alias("admissions"),
                 F.approx_count_distinct("patient_id", rsd).alias("distinct_patients")))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each clinical table, plus the total row count."""
    t = Tables(spark, data_dir)
    out = None
    for name in CLINICAL_TABLES:
        df = t[name]
        part = df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
        out = part if out is None else out.unionByName(part)
    total = out.agg(F.sum("n_rows").alias("n_rows")).select(
        F.lit("total").alias("table_name"), F.col("n_rows").cast("bigint"),
        F.lit(None).cast("int").alias("n_columns"))
    return out.unionByName(total)


def weekly_tenant_report(spark: SparkSession, data_dir: str, tenant_id: str = "tn_aster",
                         ref_date: str = "2024-06-05", archive_dir: str | None = None) -> DataFrame:
    """Weekly metrics of one tenant for the Monday-Sunday week before the one
    holding ``ref_date``; with ``archive_dir`` the report row is archived."""
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "patient_id", "tenant_id",
                                               "admission_date", "length_of_stay",
                                               "readmission_flag", "department"])
    week_start = F.date_sub(F.date_trunc("week", F.lit(ref_date).cast("date")).cast("date"), 7)
    week_end = F.date_add(week_start, 6)
    day = parse_wallclock(F.col("admission_date")).cast("date")
    rows = cur.where((F.col("tenant_id") == tenant_id) & day.between(week_start, week_end))
    dept = (rows.where(F.col("department").isNotNull()).groupBy("department")
            .agg(F.count("*").alias("n")))
    u = _tag_union([
        ("adm", rows, {"length_of_stay": F.col("length_of_stay"),
                       "readmission_flag": F.col("readmission_flag"),
                       "patient_id": F.col("patient_id")}),
        ("dept", dept, {"department": F.col("department"), "n": F.col("n")}),
    ], {"length_of_stay": "int", "readmission_flag": "int", "patient_id": "string",
        "department": "string", "n": "bigint"})
    agg = u.agg(
        F.count_if(_is("adm")).alias("admissions"),
        F.coalesce(round_half_up(F.avg("length_of_stay"), 1), F.lit(0.0)).alias("avg_length_of_stay"),
        F.coalesce(round_half_up(nonzero_share(F.col("readmission_flag")) * 100, 2),
                   F.lit(0.0)).alias("readmission_pct"),
        F.count_distinct("patient_id").alias("distinct_patients"),
        F.slice(F.sort_array(F.collect_list(F.when(_is("dept"), F.struct(
            (-F.col("n")).alias("k"), F.col("department").alias("department"),
            F.col("n").alias("admissions"))))), 1, 10).alias("_top"))
    report = agg.select(F.lit(tenant_id).alias("tenant_id"), week_start.alias("week_start"),
                        week_end.alias("week_end"), "admissions", "avg_length_of_stay",
                        "readmission_pct", "distinct_patients",
                        F.transform("_top", lambda e: F.struct(e["department"].alias("department"),
                                                               e["admissions"].alias("admissions")))
                        .alias("top_departments"))
    if archive_dir is not None:
        archive_rows(spark, report, archive_dir, "weekly")
    return report


WEEKLY_TENANT_REPORT_SQL = f"""
WITH {CURRENT_ADMISSIONS_CTE},
wk AS (SELECT CAST(CAST(date_trunc('week', DATE '2024-06-05') AS DATE) - 7 AS DATE) AS ws),
rows AS (SELECT cur.* FROM cur, wk WHERE tenant_id = 'tn_aster'
         AND CAST({parsed_date('admission_date')} AS DATE) BETWEEN wk.ws AND wk.ws + 6),
d AS (SELECT department, count(*) n FROM rows WHERE department IS NOT NULL GROUP BY 1)
SELECT 'tn_aster' AS tenant_id, (SELECT ws FROM wk) AS week_start,
       (SELECT CAST(ws + 6 AS DATE) FROM wk) AS week_end,
       (SELECT count(*) FROM rows) AS admissions,
       (SELECT coalesce(round(avg(length_of_stay), 1), 0) FROM rows) AS avg_length_of_stay,
       (SELECT coalesce(round(100.0 * avg(CASE WHEN readmission_flag IS NULL THEN NULL
                        WHEN readmission_flag <> 0 THEN 1.0 ELSE 0.0 END), 2), 0) FROM rows) AS readmission_pct,
       (SELECT count(DISTINCT patient_id) FROM rows) AS distinct_patients,
       (SELECT coalesce(list({{'department': department, 'admissions': n}} ORDER BY n DESC, department ASC)[1:10], [])
        FROM d) AS top_departments
"""


# ---------------------------------------------------------------------------
# Patient page

def patient_summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all patients: mean age, mean BMI, and the share
    with diabetes and hypertension in per cent."""
    return Tables(spark, data_dir)["patients"].agg(
        round_half_up(F.avg("age"), 1).alias("mean_age"), round_half_up(F.avg("bmi"), 1).alias("mean_bmi"),
        *[round_half_up(100 * F.avg((F.col(c) != 0).cast("int")), 1).alias(f"{c}_rate_pct") for c in ("diabetes", "hypertension")])


PATIENT_SUMMARY_CARDS_SQL = """
SELECT round(avg(age), 1) AS mean_age, round(avg(bmi), 1) AS mean_bmi,
       round(100.0 * count(*) FILTER (WHERE diabetes <> 0) / nullif(count(diabetes), 0), 1) AS diabetes_rate_pct,
       round(100.0 * count(*) FILTER (WHERE hypertension <> 0) / nullif(count(hypertension), 0), 1) AS hypertension_rate_pct
FROM patients
"""
