"""Privacy and compliance jobs: pseudonymisation, anonymisation, erasure,
de-identified export, retention purge, legal holds, contact masking and
field encryption.

Target patient sets may be as large as a table, so they are DataFrames joined
with semi/anti joins, never driver-side id lists; small literal lists are
accepted for convenience and turned into a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.common import ntz_literal, parse_wallclock
from wardlake.plans.sql_common import parsed_date
from wardlake.functions.text import (DATE_REDACTED, decade, digits_only, encrypt_text, is_encrypted,
                                     mask_contact, pseudonym, redact_dates)
from wardlake.session import run_dir
from wardlake.sources.lake import append_log
from wardlake.sources.partitioned import PartitionedTable, hash_part, kept_table
from wardlake.sources.tables import Tables

# Demonstration secrets for the registered example runs; real runs pass their own.
DEFAULT_SALT = "wardlake-demo-salt"
DEFAULT_SECRET = "wardlake-demo-key"
# Example target patients of the registered anonymisation and erasure runs.
DEFAULT_TARGETS = ("PT0000000001", "PT0000000002", "PT0000000003", "PT0000000297")
REDACTED_NOTE = "[REDACTED — anonymized]"


def _ids(spark: SparkSession, targets: Sequence[str] | DataFrame) -> DataFrame:
    if isinstance(targets, DataFrame):
        return targets.select(F.col(targets.columns[0]).alias("patient_id")).distinct()
    return spark.createDataFrame([(p,) for p in targets], "patient_id string").distinct()


def active_hold_patients(holds: DataFrame) -> DataFrame:
    """Patients named by a legal hold that is not released (any category)."""
    return (holds.where(F.col("released_at").isNull() & F.col("patient_id").isNotNull())
            .select("patient_id").distinct())


def patient_status(spark: SparkSession, store_dir: str) -> PartitionedTable:
    """What privacy jobs did with each patient last."""
    return PartitionedTable(spark, f"{store_dir}/patient_status", hash_part("patient_id"))


def pseudonym_map(spark: SparkSession, store_dir: str) -> PartitionedTable:
    """Patients with their pseudonyms."""
    return PartitionedTable(spark, f"{store_dir}/pseudonym_map", hash_part("patient_id"))


def pseudonymize_patients(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT, store_dir: str | None = None) -> DataFrame:
    """Keyed pseudonym for every patient; patients under an active hold are
    refused.  Pseudonyms and outcomes are stored by patient, and patients of
    earlier runs keep theirs."""
    store_dir = store_dir or run_dir(spark, "privacy")
    t = Tables(spark, data_dir)
    held = active_hold_patients(t["legal_holds"]).withColumn("_held", F.lit(True))
    x = t["patients"].select("patient_id").join(held, "patient_id", "left")
    out = x.select("patient_id",
                   F.when(F.col("_held").isNull(), pseudonym(F.col("patient_id"), salt)).alias("pseudonym"),
                   F.when(F.col("_held").isNull(), F.lit("pseudonymized"))
                   .otherwise(F.lit("refused_legal_hold")).alias("status"))
    pseudonym_map(spark, store_dir).upsert(out.where(F.col("pseudonym").isNotNull()).select("patient_id", "pseudonym"), "patient_id")
    patient_status(spark, store_dir).upsert(out.select("patient_id", "status"), "patient_id")
    return out


def _split_targets(t: Tables, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(allowed, refused) target patients by active legal hold."""
    held = active_hold_patients(t["legal_holds"])
    return targets.join(held, "patient_id", "left_anti"), targets.join(held, "patient_id", "left_semi")


def _anonymized(patients: DataFrame, ids: DataFrame, salt: str) -> DataFrame:
    """``patients`` with pseudonyms, decades of age and no personal fields for those in ``ids``."""
    rows = patients.join(ids.withColumn("_anon", F.lit(True)), "patient_id", "left")
    hidden = F.col("_anon").isNotNull()
    changed = {c: F.lit(None) for c in ("full_name", "national_id", "birth_date", "bmi", "smoking_status", "phone", "email")}
    changed |= {"patient_id": pseudonym(F.col("patient_id"), salt), "age": decade(F.col("age"))}
    return rows.select([F.when(hidden, changed[c].cast(patients.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in changed
                        else F.col(c) for c in patients.columns])


def anonymize_patients(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT,
                       patient_ids: Sequence[str] | DataFrame = DEFAULT_TARGETS, store_dir: str | None = None) -> DataFrame:
    """Anonymise the target patients, except those under an active hold, and
    return the whole patients table after the job.

    In the stored tables their notes are redacted, their admissions carry the
    pseudonym, and their rows leave the pseudonym map.  Patients change last, so
    that a run that was stopped can be repeated.
    """
    store_dir = store_dir or run_dir(spark, "privacy")
    allowed, _ = _split_targets(Tables(spark, data_dir), _ids(spark, patient_ids))
    patients, admissions, notes = (kept_table(spark, store_dir, data_dir, n) for n in ("patients", "admissions", "clinical_notes"))
    allowed = patients.read().join(allowed, "patient_id", "left_semi").select("patient_id").distinct()
    own = admissions.read().join(allowed, "patient_id", "left_semi")
    stays = own.select("admission_id").distinct().withColumn("_own", F.lit(True))
    plain = notes.read().where(~F.col("note_text").eqNullSafe(REDACTED_NOTE)).join(stays, "admission_id", "left_semi")
    notes.change(plain, lambda rows: rows.join(stays, "admission_id", "left").withColumn(
        "note_text", F.when(F.col("_own"), REDACTED_NOTE).otherwise(F.col("note_text"))).select(rows.columns))
    _move_rows(admissions, own, allowed, lambda rows: rows.withColumn("patient_id", pseudonym(F.col("patient_id"), salt)))
    known = pseudonym_map(spark, store_dir)
    if known.exists():
        known.change(known.read().join(allowed, "patient_id", "left_semi"), lambda rows: rows.join(allowed, "patient_id", "left_anti"))
    patient_status(spark, store_dir).upsert(allowed.select("patient_id", F.lit("anonymized").alias("status")), "patient_id")
    _move_rows(patients, patients.read().join(allowed, "patient_id", "left_semi"), allowed, lambda rows: _anonymized(rows, allowed, salt))
    return patients.read()


def _move_rows(table: PartitionedTable, rows: DataFrame, ids: DataFrame, edit: Callable[[DataFrame], DataFrame]) -> None:
    """Replace ``rows``, those of the patients ``ids``, by what ``edit`` makes
    of them, which can belong to other partitions."""
    changed = edit(rows)
    parts = sorted({*table.parts_of(rows), *table.parts_of(changed)})
    if parts:
        table.commit(table.read(parts).join(ids, "patient_id", "left_anti").unionByName(changed), parts)


# Tables reached from a patient: directly by patient_id, or through the
# admission ids of that patient's admissions.
PATIENT_TABLES = ["patients", "admissions"]
ADMISSION_CHILD_TABLES = ["diagnoses", "medications", "lab_results", "vital_signs", "clinical_notes",
                          "risk_scores"]


def erase_patients(spark: SparkSession, data_dir: str, patient_ids: Sequence[str] | DataFrame = DEFAULT_TARGETS,
                   store_dir: str | None = None) -> DataFrame:
    """Right to erasure: remove the target patients, except those under an
    active hold, with every row that belongs to them, and report the rows
    removed per table.

    Only partitions with such rows are rewritten.  Patients and admissions go
    last, so that a run that was stopped can be repeated; another run over the
    same ``store_dir`` removes nothing.
    """
    store_dir = store_dir or run_dir(spark, "privacy")
    erase, _ = _split_targets(Tables(spark, data_dir), _ids(spark, patient_ids))
    stays = kept_table(spark, store_dir, data_dir, "admissions").read().join(erase, "patient_id", "left_semi").select("admission_id").distinct()
    removed = {}
    for name in [*ADMISSION_CHILD_TABLES, *reversed(PATIENT_TABLES)]:
        key, ids = ("patient_id", erase) if name in PATIENT_TABLES else ("admission_id", stays)
        table = kept_table(spark, store_dir, data_dir, name)
        own = table.read().join(ids, key, "left_semi")
        removed[name] = own.count()
        if removed[name]:
            table.change(own, lambda rows: rows.join(ids, key, "left_anti"))
    if removed["patients"]:
        patient_status(spark, store_dir).upsert(erase.select("patient_id", F.lit("erased").alias("status")), "patient_id")
    append_log(spark, f"{store_dir}/_deletion_jobs", {"job": "erasure", "rows_deleted": removed})
    return spark.createDataFrame([(n, removed[n]) for n in PATIENT_TABLES + ADMISSION_CHILD_TABLES], "table_name string, rows_deleted long")


def _erase_sql(targets) -> str:
    parts = [f"SELECT '{t}' AS table_name, count(*) AS rows_deleted FROM {t} WHERE patient_id IN (SELECT patient_id FROM e)"
             for t in PATIENT_TABLES]
    parts += [f"SELECT '{t}', count(*) FROM {t} WHERE admission_id IN (SELECT admission_id FROM a)"
              for t in ADMISSION_CHILD_TABLES]
    return f"""WITH e AS (SELECT patient_id FROM (VALUES {", ".join(f"('{t}')" for t in targets)}) v(patient_id)
           WHERE patient_id NOT IN (SELECT patient_id FROM legal_holds
                                    WHERE released_at IS NULL AND patient_id IS NOT NULL)),
a AS (SELECT DISTINCT admission_id FROM admissions WHERE patient_id IN (SELECT patient_id FROM e))
""" + "\nUNION ALL\n".join(parts)


ERASE_PATIENTS_SQL = _erase_sql(DEFAULT_TARGETS)


def deidentified_export(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT,
                        output_dir: str | None = None) -> DataFrame:
    """Research export of patients: identifiers dropped, ids pseudonymised,
    ages coarsened, dates redacted.  With ``output_dir`` the export is
    written there as files for the requester."""
    p = Tables(spark, data_dir)["patients"]

    def date_text(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(F.lit(DATE_REDACTED)).alias(c)

    out = p.select(pseudonym(F.col("patient_id"), salt).alias("patient_id"),
                   redact_dates(F.col("tenant_id")).alias("tenant_id"), date_text("birth_date"),
                   decade(F.col("age")).alias("age"), redact_dates(F.col("gender")).alias("gender"),
                   redact_dates(F.col("blood_type")).alias("blood_type"), "bmi",
                   redact_dates(F.col("smoking_status")).alias("smoking_status"), "diabetes", "hypertension",
                   date_text("created_at"))
    if output_dir is not None:
        out.write.mode("overwrite").parquet(output_dir)
        return spark.read.parquet(output_dir)
    return out


# Retention period (days) and time column per data category.
RETENTION_POLICIES = [("clinical_notes", 2555, "authored_at"), ("lab_results", 1825, "test_date"),
                      ("admissions", 2555, "admission_date"), ("access_logs", 2190, "logged_at")]


def retention_purge(spark: SparkSession, data_dir: str, as_of: str = "2031-01-01 00:00:00", store_dir: str | None = None) -> DataFrame:
    """Remove, per category, the rows older than its retention period that no
    legal hold protects; a patient-less hold on a category protects all of it.

    Only partitions with such rows are rewritten, and a second run with the
    same ``store_dir`` purges nothing.
    """
    store_dir = store_dir or run_dir(spark, "retention")
    t = Tables(spark, data_dir)
    holds = t["legal_holds"].where(F.col("released_at").isNull())
    report = []
    for category, days, column in RETENTION_POLICIES:
        cutoff = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)
        time = parse_wallclock(F.col(column)) if category == "admissions" else F.col(column)
        due = F.coalesce(time < ntz_literal(cutoff), F.lit(False))
        held = holds.where(F.col("patient_id").isNotNull() & F.coalesce(F.col("data_category") == category, F.lit(True)))
        held, key = held.select("patient_id").distinct(), "patient_id"
        if category in ("clinical_notes", "lab_results"):
            # By the landed admissions, as the stored ones may be purged before what belongs to them.
            held, key = t["admissions"].join(held, "patient_id", "left_semi").select("admission_id").distinct(), "admission_id"
        table = kept_table(spark, store_dir, data_dir, category)
        old = table.read().where(due)
        free = old.join(held, key, "left_anti")
        skipped = not holds.where(F.col("patient_id").isNull() & (F.col("data_category") == category)).isEmpty()
        n_due, purged = old.count(), 0 if skipped else free.count()
        if purged:
            table.change(free, lambda rows: rows.where(~due).unionByName(rows.where(due).join(held, key, "left_semi")))
        report.append((category, days, cutoff, n_due, n_due - purged, purged, "skipped_hold" if skipped else "purged"))
        append_log(spark, f"{store_dir}/_deletion_jobs", {"job": "retention", "category": category, "cutoff": cutoff, "due": n_due, "purged": purged})
    return spark.createDataFrame(report, "category string, retention_days int, cutoff timestamp_ntz, due long, held long, purged long, status string")


def _retention_sql(as_of: str) -> str:
    parts = []
    for category, days, col in RETENTION_POLICIES:
        ts = parsed_date(col) if category == "admissions" else col
        cutoff = f"(TIMESTAMP '{as_of}' - INTERVAL {days} DAY)"
        if category in ("admissions", "access_logs"):
            held = (f"patient_id IN (SELECT patient_id FROM h WHERE patient_id IS NOT NULL "
                    f"AND (data_category IS NULL OR data_category = '{category}'))")
        else:
            held = (f"admission_id IN (SELECT admission_id FROM admissions WHERE patient_id IN "
                    f"(SELECT patient_id FROM h WHERE patient_id IS NOT NULL "
                    f"AND (data_category IS NULL OR data_category = '{category}')))")
        parts.append(f"""SELECT '{category}' AS category, CAST({days} AS INTEGER) AS retention_days,
       CAST({cutoff} AS TIMESTAMP) AS cutoff,
       count(*) FILTER (WHERE {ts} < {cutoff}) AS due,
       count(*) FILTER (WHERE {ts} < {cutoff} AND {held}) AS held0,
       EXISTS (SELECT 1 FROM h WHERE patient_id IS NULL AND data_category = '{category}') AS skip
FROM {category}""")
    body = "\nUNION ALL\n".join(parts)
    return f"""WITH h AS (SELECT * FROM legal_holds WHERE released_at IS NULL),
r AS ({body})
SELECT category, retention_days, cutoff, due, CASE WHEN skip THEN due ELSE held0 END AS held,
       CASE WHEN skip THEN 0 ELSE due - held0 END AS purged,
       CASE WHEN skip THEN 'skipped_hold' ELSE 'purged' END AS status
FROM r"""


RETENTION_PURGE_SQL = _retention_sql("2031-01-01 00:00:00")


def active_legal_holds(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31 00:00:00") -> DataFrame:
    """Holds in force at ``as_of`` and their scope."""
    h = Tables(spark, data_dir)["legal_holds"]
    at = ntz_literal(as_of)
    live = h.where((F.col("placed_at") <= at) & (F.col("released_at").isNull() | (F.col("released_at") > at)))
    scope = (F.when(F.col("data_category").isNull(), "patient")
             .when(F.col("patient_id").isNull(), "category").otherwise("patient_category"))
    return live.select("hold_id", "patient_id", "data_category", "reason", "placed_at", scope.alias("scope"))


ACTIVE_LEGAL_HOLDS_SQL = """
SELECT hold_id, patient_id, data_category, reason, placed_at,
       CASE WHEN data_category IS NULL THEN 'patient' WHEN patient_id IS NULL THEN 'category'
            ELSE 'patient_category' END AS scope
FROM legal_holds
WHERE placed_at <= TIMESTAMP '2024-12-31 00:00:00'
  AND (released_at IS NULL OR released_at > TIMESTAMP '2024-12-31 00:00:00')
"""


def contact_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partly masked e-mail and phone of every patient."""
    p = Tables(spark, data_dir)["patients"]
    digits = digits_only(F.col("phone"))
    return p.select("patient_id", mask_contact(F.col("email")).alias("masked_email"),
                    digits.alias("phone_digits"), mask_contact(digits).alias("masked_phone"))


def _mask_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN strpos({v}, '@') > 0 THEN "
            f"left(split_part({v}, '@', 1), 2) || '***@' || substr({v}, strpos({v}, '@') + 1) "
            f"WHEN length({v}) > 4 THEN left({v}, 4) || '***' ELSE '***' END")


CONTACT_MASKING_SQL = f"""
WITH p AS (SELECT patient_id, email, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM patients)
SELECT patient_id, {_mask_sql('email')} AS masked_email, d AS phone_digits, {_mask_sql('d')} AS masked_phone
FROM p
"""


def notes_encryption(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET, store_dir: str | None = None) -> DataFrame:
    """Encrypt the stored note texts (AES-GCM, 'enc:v1:' prefix); empty and
    already encrypted ones are skipped and counted.  Only months with plain
    notes are rewritten, so a second run with the same ``store_dir`` encrypts
    nothing."""
    store_dir = store_dir or run_dir(spark, "notes")
    notes = kept_table(spark, store_dir, data_dir, "clinical_notes")
    text = F.col("note_text")
    empty = text.isNull() | text.rlike(r"^\s*$")
    done = ~empty & is_encrypted(text)
    report = notes.read().agg(F.count("*").alias("notes"), F.count_if(~empty & ~done).alias("encrypted"),
                              F.count_if(empty).alias("skipped_empty"), F.count_if(done).alias("skipped_encrypted")).first()
    notes.change(notes.read().where(~empty & ~done), lambda rows: rows.withColumn("note_text", encrypt_text(text, secret)))
    append_log(spark, f"{store_dir}/_encryption_jobs", report.asDict())
    return spark.createDataFrame([tuple(report)], "notes long, encrypted long, skipped_empty long, skipped_encrypted long")


NOTES_ENCRYPTION_SQL = r"""
SELECT count(*) AS notes,
       count(*) FILTER (WHERE note_text IS NOT NULL AND NOT regexp_full_match(note_text, '\s*')
                        AND NOT starts_with(note_text, 'enc:v1:')) AS encrypted,
       count(*) FILTER (WHERE note_text IS NULL OR regexp_full_match(note_text, '\s*')) AS skipped_empty,
       count(*) FILTER (WHERE note_text IS NOT NULL AND NOT regexp_full_match(note_text, '\s*')
                        AND starts_with(note_text, 'enc:v1:')) AS skipped_encrypted
FROM clinical_notes
"""
