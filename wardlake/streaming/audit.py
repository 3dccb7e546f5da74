"""The audit trail: an append-only table of API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.web import phi_patient_id, phi_type
from wardlake.session import run_dir
from wardlake.sources.tables import read_stream

DENIED = (401, 403)


def audit_rows(requests: DataFrame) -> DataFrame:
    """Audit records of the API requests among ``requests``."""
    path = F.regexp_replace(F.regexp_replace("resource", "^/+|/+$", ""), "/", "_")
    denied = F.when(F.col("status_code").isin(*DENIED), "denied_").otherwise("")
    return requests.where(F.col("resource").startswith("/api/")).select(
        "log_id", "logged_at", "username", "role", F.concat(denied, F.lower("http_method"), F.lit("_"), path).alias("action"),
        F.coalesce(phi_type(F.col("resource")), F.lit("api")).alias("resource_type"), phi_patient_id(F.col("resource")).alias("patient_id"),
        "status_code", "ip_address")


def audit_trail_append(spark: SparkSession, data_dir: str, trail_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the API requests of the access log stream to the audit trail and
    return the whole trail.

    Spark's file sink notes each micro-batch in its commit log once it is
    complete, so a restart with the same ``trail_dir`` adds no request twice,
    and files of the trail never change.  No request is too late to be stored.
    """
    trail_dir = trail_dir or run_dir(spark, "audit_trail")
    rows = audit_rows(read_stream(spark, data_dir, "access_logs", max_files_per_trigger))
    query = (rows.writeStream.format("parquet").option("path", f"{trail_dir}/trail").option("checkpointLocation", f"{trail_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{trail_dir}/trail")


AUDIT_TRAIL_SQL = r"""
SELECT log_id, logged_at, username, role,
       CASE WHEN status_code IN (401, 403) THEN 'denied_' ELSE '' END || lower(http_method) || '_' || replace(trim(resource, '/'), '/', '_') AS action,
       CASE WHEN regexp_matches(resource, '/api/v1/patients/([^/]+)') THEN 'patient'
            WHEN regexp_matches(resource, '/api/v1/imaging/studies/([^/]+)') THEN 'imaging'
            WHEN regexp_matches(resource, '/api/v1/ml/.*/notes') THEN 'clinical_notes'
            WHEN regexp_matches(resource, '/api/v1/compliance') THEN 'compliance' ELSE 'api' END AS resource_type,
       nullif(regexp_extract(resource, '/api/v1/(?:patients|imaging/studies)/([^/?][^/]*)', 1), '') AS patient_id, status_code, ip_address
FROM access_logs WHERE starts_with(resource, '/api/')
"""
