"""Operational jobs around the alerts, the run log, tenants and consent:
acknowledgement ledger, notification routing, threshold maintenance, run
health rules, consent and legal-hold ledgers, exports and report archives.

Ledgers are append-only tables; their current state is the latest row per
key, so every update is an append and every read a hash aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.clinical import DEFAULT_THRESHOLD, DEPARTMENT_THRESHOLDS, department_threshold
from wardlake.functions.common import ntz_literal, round_half_up
from wardlake.functions.text import mask_contact
from wardlake.operators.evaluation import auc_by_group
from wardlake.operators.latest import current_admissions, latest_by, latest_score
from wardlake.plans.scores import MODEL_ALERT_COLUMNS, SEVERITIES, outcome_labels
from wardlake.sources.lake import archive_rows
from wardlake.sources.tables import Tables

# Severity ranks used by notification routing (higher is more severe).
SEVERITY_RANK = {"low": 1, "medium": 2, "high": 3, "critical": 4}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def scoped(df: DataFrame, tenant_id: str) -> DataFrame:
    """Rows of one tenant (the tenant predicate every tenant-facing read uses)."""
    return df.where(F.col("tenant_id") == tenant_id)


# ---------------------------------------------------------------------------
# Alert acknowledgement

def active_alerts(alerts: DataFrame, acks: DataFrame | None) -> DataFrame:
    """Alerts without an acknowledgement."""
    if acks is None:
        return alerts
    return alerts.join(acks.select("alert_type", "admission_id").distinct(), ["alert_type", "admission_id"],
                       "left_anti")


def acknowledge(spark: SparkSession, acks: DataFrame | None, alert_type: str, admission_id: str,
                user: str) -> tuple[DataFrame, bool]:
    """Acknowledgement ledger after acknowledging one alert, and whether it
    changed (an alert already acknowledged is left as it is)."""
    row = spark.createDataFrame([(alert_type, admission_id, user, _now())],
                                "alert_type string, admission_id string, acknowledged_by string, "
                                "acknowledged_at timestamp_ntz")
    if acks is None:
        return row, True
    seen = acks.where((F.col("alert_type") == alert_type) & (F.col("admission_id") == admission_id)).limit(1).count()
    return (acks, False) if seen else (acks.unionByName(row), True)


def alert_counts_by_severity(alerts: DataFrame, acks: DataFrame | None = None) -> DataFrame:
    return active_alerts(alerts, acks).groupBy("severity").agg(F.count("*").alias("alerts"))


# ---------------------------------------------------------------------------
# Notification routing

def _rank(col) -> F.Column:
    pairs = []
    for k, v in SEVERITY_RANK.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[col]


def route_notifications(alerts: DataFrame, recipients: DataFrame, global_minimum: str = "high") -> DataFrame:
    """(alert, channel, recipient) rows: each alert goes to the enabled
    recipients of its tenant whose minimum severity it reaches, and only when
    it also reaches the global minimum.  An equi-join on tenant followed by
    the rank filter; addresses are returned masked as well."""
    rec = recipients.where(F.col("enabled") & F.col("address").isNotNull() & (F.trim("address") != ""))
    a = alerts.where(_rank(F.col("severity")) >= SEVERITY_RANK[global_minimum])
    x = a.join(rec, "tenant_id").where(_rank(F.col("severity")) >= _rank(F.col("min_severity")))
    return x.select("alert_type", "admission_id", "tenant_id", "severity", "channel", "address",
                    mask_contact(F.col("address")).alias("masked_address"))


# ---------------------------------------------------------------------------
# Readmission thresholds

def threshold_table(spark: SparkSession, overrides: DataFrame | None = None) -> DataFrame:
    """Department thresholds: the defaults merged with overrides (latest
    override per department wins); values outside [0, 1] are rejected."""
    base = spark.createDataFrame([(k, float(v)) for k, v in DEPARTMENT_THRESHOLDS.items()],
                                 "department string, risk_threshold double")
    if overrides is None:
        return base
    bad = overrides.where(~F.col("risk_threshold").between(0.0, 1.0)).limit(1).count()
    if bad:
        raise ValueError("risk thresholds must lie between 0 and 1")
    latest = latest_by(overrides, ["department"], ["updated_at"], ["department", "risk_threshold", "updated_at"])
    return (base.join(latest.select("department"), "department", "left_anti")
            .unionByName(latest.select("department", "risk_threshold")))


def threshold_for(thresholds: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` with the threshold of its department, else the default."""
    return (df.join(thresholds, "department", "left")
            .withColumn("threshold", F.coalesce(F.col("risk_threshold"), F.lit(DEFAULT_THRESHOLD)))
            .drop("risk_threshold"))


# ---------------------------------------------------------------------------
# Run health rules over the run log

def run_health(run_log: DataFrame, as_of: str | None = None, stale_seconds: int = 7200) -> DataFrame:
    """Per job and mode: its runs, the last one and the last success, failures
    in the hour before ``as_of`` (the newest start by default), and whether an
    incremental load has had no success for ``stale_seconds``.  ``run_log``
    holds (run_id, job_name, mode, status, started_at, finished_at)."""
    at = run_log.agg(F.max("started_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    jobs = run_log.withColumn("failed_lately", (F.col("status") != "success") & (F.col("finished_at") <= at)
                              & (F.col("finished_at") > at - F.expr("INTERVAL 1 HOUR"))).groupBy("job_name", "mode").agg(
        F.count("*").alias("runs"), F.max(F.struct("started_at", "run_id", "status")).alias("last"),
        F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("last_success_at"),
        F.count_if("failed_lately").alias("failures_last_hour"))
    watched = F.coalesce((F.col("job_name") == "health_etl") & (F.col("mode") == "incremental"), F.lit(False))
    late = F.col("last_success_at").isNull() | (F.col("last_success_at") < at - F.make_dt_interval(secs=F.lit(stale_seconds)))
    return jobs.select("job_name", "mode", "runs", F.col("last.run_id").alias("last_run_id"), F.col("last.status").alias("last_status"),
                       F.col("last.started_at").alias("last_started_at"), "last_success_at", "failures_last_hour",
                       (F.col("last.status") != "success").alias("failing"), (watched & late).alias("stale"))


def recent_runs(run_log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent runs, newest first."""
    return run_log.orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).limit(n)


def read_run_log(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The ETL run log written by :func:`wardlake.plans.etl.run_etl`."""
    raw = spark.read.text(f"{warehouse_dir}/_etl_runs")
    schema = "run_id string, mode string, status string, started_at string, finished_at string"
    p = raw.select(F.from_json("value", schema).alias("r")).select("r.*")
    times = [F.to_timestamp(F.regexp_replace(c, r"\+00:00$", "")).cast("timestamp_ntz").alias(c) for c in ("started_at", "finished_at")]
    return p.select("run_id", F.lit("health_etl").alias("job_name"), "mode", "status", *times)


# ---------------------------------------------------------------------------
# Model health and risk summaries (read the score log)

AUC_FLOOR = 0.65


def model_health_alerts(spark: SparkSession, data_dir: str, auc_floor: float = AUC_FLOOR) -> DataFrame:
    """Per probability model in the score log: AUC of the latest score per
    admission against the observed outcome, and an alert when it falls
    below the floor (the model-quality operations rule)."""
    t = Tables(spark, data_dir)
    latest = latest_score(t["risk_scores"]).select("model_name", "admission_id", "score")
    pairs = latest.join(outcome_labels(t["admissions"]), ["model_name", "admission_id"]) \
        .where(F.col("label").isNotNull())
    auc = auc_by_group(pairs, ["model_name"])
    n = pairs.groupBy("model_name").agg(F.count("*").alias("n"))
    return (n.join(auc, "model_name", "left")
            .select("model_name", "n", round_half_up(F.col("auc"), 4).alias("auc"),
                    F.coalesce(F.col("auc") < auc_floor, F.lit(False)).alias("below_floor")))


def risk_summary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department of the current admissions: admissions with a latest
    readmission score, their mean risk, how many reach the department
    threshold, and the mean absolute error of the latest stay prediction."""
    t = Tables(spark, data_dir)
    cur = current_admissions(t["admissions"], ["admission_id", "department", "length_of_stay"])
    readm = latest_score(t["risk_scores"], "readmission").select("admission_id", F.col("score").alias("risk"))
    los = latest_score(t["risk_scores"], "los").select("admission_id", F.col("score").alias("los_pred"))
    x = cur.join(readm, "admission_id", "left").join(los, "admission_id", "left") \
        .withColumn("threshold", department_threshold(F.col("department")))
    err = F.abs(F.col("los_pred") - F.col("length_of_stay"))
    return x.groupBy("department").agg(
        F.count("risk").alias("scored"), round_half_up(F.avg("risk"), 4).alias("mean_risk"),
        F.count_if(F.col("risk") >= F.col("threshold")).alias("at_or_above_threshold"),
        round_half_up(F.avg(err), 4).alias("los_mean_abs_error"))


RISK_SUMMARY_BY_DEPARTMENT_SQL = """
WITH cur AS (SELECT * FROM admissions WHERE admission_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY admission_id
                                        ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1),
ls AS (SELECT * FROM risk_scores WHERE score IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY model_name, admission_id ORDER BY scored_at DESC, score_id DESC) = 1),
x AS (SELECT cur.department, cur.length_of_stay, r.score AS risk, l.score AS los_pred,
             CASE cur.department WHEN 'Cardiology' THEN 0.75 WHEN 'Neurology' THEN 0.70
                  WHEN 'Oncology' THEN 0.72 WHEN 'Orthopedics' THEN 0.68 WHEN 'Internal Medicine' THEN 0.70
                  WHEN 'Pediatrics' THEN 0.65 WHEN 'Surgery' THEN 0.73 WHEN 'Psychiatry' THEN 0.68
                  ELSE 0.7 END AS threshold
      FROM cur LEFT JOIN ls r ON r.admission_id = cur.admission_id AND r.model_name = 'readmission'
      LEFT JOIN ls l ON l.admission_id = cur.admission_id AND l.model_name = 'los')
SELECT department, count(risk) AS scored, round(avg(risk), 4) AS mean_risk,
       count(*) FILTER (WHERE risk >= threshold) AS at_or_above_threshold,
       round(avg(abs(los_pred - length_of_stay)), 4) AS los_mean_abs_error
FROM x GROUP BY department
"""


# ---------------------------------------------------------------------------
# Consent and legal-hold ledgers

# Lawful bases accepted for a consent record.
LAWFUL_BASES = ["consent", "contract", "legal_obligation", "vital_interest", "public_interest", "legitimate_interest", "treatment",
                "research"]


def record_consent(ledger: DataFrame | None, records: DataFrame) -> DataFrame:
    """Ledger after appending consent records; a record with an unknown
    lawful basis rejects the whole append."""
    bad = records.where(~F.col("lawful_basis").isin(LAWFUL_BASES) | F.col("lawful_basis").isNull()).limit(1).count()
    if bad:
        raise ValueError(f"lawful basis must be one of {LAWFUL_BASES}")
    return records if ledger is None else ledger.unionByName(records)


def consent_view(ledger: DataFrame) -> DataFrame:
    """Current consent per (patient, purpose): its latest record."""
    return latest_by(ledger, ["patient_id", "purpose"], ["recorded_at"],
                     ["patient_id", "purpose", "granted", "lawful_basis", "recorded_at"])


def place_hold(spark: SparkSession, ledger: DataFrame, hold_id: int, patient_id: str | None,
               data_category: str | None, reason: str, placed_by: str) -> DataFrame:
    row = spark.createDataFrame([(hold_id, patient_id, data_category, reason, placed_by, _now(), None)],
                                ledger.schema)
    return ledger.unionByName(row)


def release_hold(ledger: DataFrame, hold_id: int) -> DataFrame:
    """Ledger with the hold released now; releasing a hold that is not
    active is an error."""
    active = ledger.where((F.col("hold_id") == hold_id) & F.col("released_at").isNull()).limit(1).count()
    if not active:
        raise ValueError(f"legal hold {hold_id} is not active")
    now = F.lit(_now().isoformat(sep=" ")).cast("timestamp_ntz")
    return ledger.withColumn("released_at", F.when((F.col("hold_id") == hold_id) & F.col("released_at").isNull(),
                                                    now).otherwise(F.col("released_at")))


def anonymization_status(patients: DataFrame, status_log: DataFrame | None) -> DataFrame:
    """Status of every patient: its latest recorded status, else 'identified'."""
    if status_log is None:
        return patients.select("patient_id", F.lit("identified").alias("status"))
    latest = latest_by(status_log, ["patient_id"], ["recorded_at"], ["patient_id", "status", "recorded_at"])
    return (patients.select("patient_id").join(latest, "patient_id", "left")
            .select("patient_id", F.coalesce(F.col("status"), F.lit("identified")).alias("status")))


# ---------------------------------------------------------------------------
# Exports, archives and raw landings

def export_alerts_csv(alerts: DataFrame, path: str, severities: Sequence[str] = tuple(SEVERITIES)) -> None:
    """Write the filtered alert table as CSV files with a header."""
    alerts.where(F.col("severity").isin(list(severities))).select(*MODEL_ALERT_COLUMNS) \
        .write.mode("overwrite").option("header", True).csv(path)


def archive_report(spark: SparkSession, report: DataFrame, archive_dir: str, kind: str = "weekly") -> None:
    """Append a report as archive rows (kind, generated time, metrics JSON)."""
    archive_rows(spark, report, archive_dir, kind)


def land_raw_files(spark: SparkSession, source_glob: str, lake_dir: str, table: str,
                   landing_date: str) -> DataFrame:
    """Land raw files unchanged (path, bytes, length) into the bronze zone."""
    files = spark.read.format("binaryFile").load(source_glob)
    out = files.select("path", "content", "length", F.lit(landing_date).cast("date").alias("dt"))
    out.write.mode("append").partitionBy("dt").parquet(f"{lake_dir}/bronze/raw/{table}")
    return out.select("path", "length")


# ---------------------------------------------------------------------------
# Registers of consent and tenants

def judged_consents(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Consent records granted by ``as_of`` (all by default), with ``reason``:
    why a record is invalid, null for valid ones."""
    if as_of is not None:
        at = ntz_literal(as_of)
        records = records.where(F.col("granted_at").isNull() | (F.col("granted_at") <= at)) \
            .withColumn("revoked_at", F.when(F.col("revoked_at") <= at, F.col("revoked_at")))
    basis = F.col("lawful_basis")
    return records.withColumn("reason", F.when(basis.isNull(), "no lawful basis").when(~basis.isin(LAWFUL_BASES), "unknown lawful basis"))


def invalid_consents(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """``consent_id`` and ``reason`` of the records that decide nothing."""
    return judged_consents(Tables(spark, data_dir)["consent_records"], as_of).where("reason IS NOT NULL").select("consent_id", "reason")


def consent_ledger_view(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Consent per patient and purpose: the latest valid record, whether it is
    in force, and how many invalid records the pair has."""
    shown = ["granted_at", "consent_id", "lawful_basis", "granted", "revoked_at"]
    valid = F.col("reason").isNull()
    return (judged_consents(Tables(spark, data_dir)["consent_records"], as_of).groupBy("patient_id", "purpose")
            .agg(F.max(F.when(valid, F.struct(*shown))).alias("last"), F.count_if(~valid).alias("invalid_records"))
            .where(F.col("last").isNotNull())
            .select("patient_id", "purpose", "last.consent_id", "last.lawful_basis", "last.granted", "last.granted_at", "last.revoked_at",
                    (F.coalesce("last.granted", F.lit(False)) & F.col("last.revoked_at").isNull()).alias("in_force"), "invalid_records"))


CONSENT_LEDGER_VIEW_SQL = """
WITH judged AS (
  SELECT *, coalesce(lawful_basis IN ('consent', 'contract', 'legal_obligation', 'vital_interest', 'public_interest',
                                      'legitimate_interest', 'treatment', 'research'), false) AS valid
  FROM consent_records),
counted AS (SELECT *, count(*) FILTER (WHERE NOT valid) OVER (PARTITION BY patient_id, purpose) AS invalid_records FROM judged)
SELECT patient_id, purpose, consent_id, lawful_basis, granted, granted_at, revoked_at,
       coalesce(granted, false) AND revoked_at IS NULL AS in_force, invalid_records
FROM counted WHERE valid
QUALIFY row_number() OVER (PARTITION BY patient_id, purpose ORDER BY granted_at DESC NULLS LAST, consent_id DESC NULLS LAST) = 1
"""


def tenant_directory(spark: SparkSession, data_dir: str, status: str | None = "active") -> DataFrame:
    """Hospitals of a status (None: all) with plan, contact and dashboard
    settings; settings that a tenant lacks take their defaults."""
    tenants = Tables(spark, data_dir)["tenants"]
    if status is not None:
        tenants = tenants.where(F.col("status") == status)
    defaults = {"primary_color": F.lit("#0891B2"), "locale": F.lit("fa"), "timezone": F.lit("Asia/Tehran"),
                "enabled_pages": F.array().cast("array<string>")}
    return tenants.select("tenant_id", "slug", "name", "plan_id", "status", "contact_email",
                          *[F.coalesce(f"settings.{c}", default).alias(c) for c, default in defaults.items()], "settings.dashboard_title")


TENANT_DIRECTORY_SQL = """
SELECT tenant_id, slug, name, plan_id, status, contact_email, coalesce(settings.primary_color, '#0891B2') AS primary_color,
       coalesce(settings.locale, 'fa') AS locale, coalesce(settings.timezone, 'Asia/Tehran') AS timezone,
       coalesce(settings.enabled_pages, []) AS enabled_pages, settings.dashboard_title AS dashboard_title
FROM tenants WHERE status = 'active'
"""
