"""Access-log analytics: rate-limit audit, error-rate rule, request metrics,
attack patterns, audit search, protected-record attribution and purge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.common import epoch_micros, ntz_literal
from wardlake.functions.web import (RATE_EXEMPT_PATHS, attack_flags, client_key,
                                    endpoint_template, phi_patient_id, phi_type, rate_limit,
                                    request_text)
from wardlake.session import run_dir
from wardlake.sources.lake import append_log
from wardlake.sources.partitioned import kept_table
from wardlake.sources.tables import Tables

MINUTE_US = 60_000_000


def rate_window_counts(logs: DataFrame, window_us: int = MINUTE_US) -> DataFrame:
    """Per request, the requests of its (client, path) key in the trailing
    window (t - window, t], the request and its same-instant peers included.

    Skew-safe: rows are bucketed by key and window-length time slot, and each
    row is also emitted once more into the next slot as context (one scan,
    two rows per request).  A window partition
    therefore holds at most two slots of one key's traffic, however hot the key
    (one client may send a third of all requests), instead of its whole
    history.
    """
    base = (logs.where(~F.col("resource").isin(RATE_EXEMPT_PATHS))
            .select("log_id", "logged_at", "resource",
                    client_key(F.col("ip_address")).alias("ip_address"),
                    epoch_micros(F.col("logged_at")).alias("_us")))
    slot = F.floor(F.col("_us") / F.lit(window_us))
    roles = F.array(F.struct(slot.alias("s"), F.lit(True).alias("p")),
                    F.struct((slot + 1).alias("s"), F.lit(False).alias("p")))
    both = base.select("*", F.explode(roles).alias("_r")).select(
        "*", F.col("_r.s").alias("_slot"), F.col("_r.p").alias("_probe")).drop("_r")
    w = (Window.partitionBy("ip_address", "resource", "_slot").orderBy("_us")
         .rangeBetween(-(window_us - 1), 0))
    counted = both.withColumn("window_count", F.count("*").over(w))
    return counted.where("_probe").drop("_probe", "_slot", "_us")


def access_rate_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests beyond the per-minute limit of their client and path."""
    logs = Tables(spark, data_dir)["access_logs"]
    counted = rate_window_counts(logs)
    return (counted.withColumn("rate_limit", rate_limit(F.col("resource")))
            .where(F.col("window_count") > F.col("rate_limit"))
            .select("log_id", "ip_address", "resource", "logged_at", "window_count", "rate_limit"))


ACCESS_RATE_BREACHES_SQL = """
WITH r AS (SELECT log_id, coalesce(ip_address, 'unknown') AS ip_address, resource, logged_at
           FROM access_logs WHERE resource NOT IN ('/health', '/docs', '/openapi.json', '/redoc')),
c AS (SELECT *, count(*) OVER (PARTITION BY ip_address, resource ORDER BY logged_at
                               RANGE BETWEEN INTERVAL '59999999 microseconds' PRECEDING AND CURRENT ROW) AS window_count
      FROM r)
SELECT log_id, ip_address, resource, logged_at, window_count,
       CAST(CASE WHEN resource IN ('/api/v1/auth/login', '/api/v1/auth/mfa/verify') THEN 10 ELSE 120 END AS INTEGER) AS rate_limit
FROM c
WHERE window_count > CASE WHEN resource IN ('/api/v1/auth/login', '/api/v1/auth/mfa/verify') THEN 10 ELSE 120 END
"""


def error_rate_windows(spark: SparkSession, data_dir: str, minutes: int = 5,
                       max_share: float = 0.05) -> DataFrame:
    """Clock-aligned windows of API traffic with their 5xx share and alert."""
    logs = Tables(spark, data_dir)["access_logs"]
    return error_share_by_window(logs, minutes, max_share)


def error_share_by_window(logs: DataFrame, minutes: int = 5, max_share: float = 0.05) -> DataFrame:
    is_error = F.col("status_code").between(500, 599)
    out = (logs.groupBy(F.window("logged_at", f"{minutes} minutes").alias("w"))
           .agg(F.count("*").alias("requests"), F.count_if(is_error).alias("errors")))
    return out.select(F.col("w.start").alias("window_start"), "requests", "errors",
                      (F.col("errors") / F.col("requests")).alias("error_share"),
                      ((F.col("errors") / F.col("requests")) > max_share).alias("alert"))


ERROR_RATE_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / count(*) AS error_share,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / count(*) > 0.05 AS alert
FROM access_logs GROUP BY 1
"""

# Upper bounds (seconds) of the cumulative latency histogram.
LATENCY_BUCKETS = [("0.01", 0.01), ("0.05", 0.05), ("0.1", 0.1), ("0.25", 0.25), ("0.5", 0.5),
                   ("1", 1.0), ("2.5", 2.5), ("5", 5.0), ("10", 10.0)]


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counters per (method, endpoint, status) and the cumulative
    latency histogram per (method, endpoint)."""
    logs = Tables(spark, data_dir)["access_logs"]
    base = (logs.where(F.col("resource") != "/metrics")
            .select("http_method", endpoint_template(F.col("resource")).alias("endpoint"),
                    F.col("status_code").cast("string").alias("status"),
                    (F.col("duration_ms") / 1000).alias("_sec")))
    requests = (base.groupBy("http_method", "endpoint", "status").agg(F.count("*").alias("value"))
                .select(F.lit("requests").alias("metric"), "http_method", "endpoint", "status",
                        F.lit(None).cast("string").alias("le"), "value"))
    buckets = [F.count_if(F.col("_sec") <= le).alias(f"b{i}") for i, (_, le) in enumerate(LATENCY_BUCKETS)]
    hist = base.groupBy("http_method", "endpoint").agg(*buckets, F.count("*").alias("binf"))
    pairs = F.array(*[F.struct(F.lit(name).alias("le"), F.col(f"b{i}").alias("value"))
                      for i, (name, _) in enumerate(LATENCY_BUCKETS)],
                    F.struct(F.lit("+Inf").alias("le"), F.col("binf").alias("value")))
    latency = (hist.select("http_method", "endpoint", F.explode(pairs).alias("p"))
               .select(F.lit("latency").alias("metric"), "http_method", "endpoint",
                       F.lit(None).cast("string").alias("status"), "p.le", "p.value"))
    return requests.unionByName(latency)


def _endpoint_sql(col: str) -> str:
    parts = f"string_split({col}, '/')"
    templ = (f"list_transform(list_zip({parts}, range(0, len({parts}))), "
             f"lambda x: CASE WHEN x[2] = 4 AND regexp_full_match(x[1], '[0-9]+') THEN '{{id}}' ELSE x[1] END)")
    return (f"CASE WHEN starts_with({col}, '/api/v1/') THEN array_to_string(({templ})[1:6], '/') "
            f"ELSE {col} END")


REQUEST_METRICS_SQL = f"""
WITH b AS (SELECT http_method, {_endpoint_sql('resource')} AS endpoint,
                  CAST(status_code AS VARCHAR) AS status, duration_ms / 1000.0 AS sec
           FROM access_logs WHERE resource <> '/metrics'),
les AS (SELECT * FROM (VALUES {", ".join(f"('{n}', {v}, {i})" for i, (n, v) in enumerate(LATENCY_BUCKETS))},
                              ('+Inf', 'inf'::DOUBLE, 9)) v(le, bound, i))
SELECT 'requests' AS metric, http_method, endpoint, status, CAST(NULL AS VARCHAR) AS le, count(*) AS value
FROM b GROUP BY http_method, endpoint, status
UNION ALL
SELECT 'latency', http_method, endpoint, NULL, les.le, count(*) FILTER (WHERE sec <= les.bound)
FROM b, les GROUP BY http_method, endpoint, les.le
"""


def attack_pattern_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose path or query text matches an attack pattern."""
    logs = Tables(spark, data_dir)["access_logs"]
    text = request_text(F.col("resource"), F.col("query_string"))
    flagged = logs.select("log_id", "ip_address", "logged_at", *attack_flags(text))
    any_flag = F.col("sql_injection") | F.col("xss") | F.col("traversal") | F.col("system_file")
    return flagged.where(any_flag)


ATTACK_PATTERN_FLAGS_SQL = r"""
WITH t AS (SELECT log_id, ip_address, logged_at,
                  CASE WHEN query_string IS NULL THEN resource ELSE resource || '?' || query_string END AS x
           FROM access_logs),
f AS (SELECT log_id, ip_address, logged_at,
             regexp_matches(x, 'union\s+select|drop\s+table|;\s*--|or\s+1\s*=\s*1', 'i') AS sql_injection,
             regexp_matches(x, '<script|javascript:|onerror\s*=', 'i') AS xss,
             regexp_matches(x, '\.\./|\.\.\\|%2e%2e') AS traversal,
             regexp_matches(x, '/etc/passwd|/proc/self', 'i') AS system_file
      FROM t)
SELECT * FROM f WHERE sql_injection OR xss OR traversal OR system_file
"""


def access_log_search(spark: SparkSession, data_dir: str, username: str | None = None,
                      patient_id: str | None = None, action: str | None = None,
                      since: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of matching access-log rows, newest first, with the total.

    The page is a top-(offset + limit) sort (``TakeOrderedAndProject``), so no
    full sort of the log happens; positions are numbered inside the page.
    """
    logs = Tables(spark, data_dir)["access_logs"]
    cond = F.lit(True)
    for col, value in (("username", username), ("patient_id", patient_id), ("action", action)):
        if value is not None:
            cond = cond & (F.col(col) == value)
    if since is not None:
        cond = cond & (F.col("logged_at") >= F.lit(since).cast("timestamp_ntz"))
    hits = logs.where(cond)
    total = hits.count()
    top = (hits.orderBy(F.col("logged_at").desc(), F.col("log_id").desc())
           .limit(offset + limit)
           .select("log_id", "logged_at", "username", "action", "resource", "patient_id",
                   "status_code", "ip_address"))
    w = Window.orderBy(F.col("logged_at").desc(), F.col("log_id").desc())
    page = top.coalesce(1).withColumn("position", F.row_number().over(w).cast("bigint"))
    return (page.where(F.col("position") > offset)
            .select("position", "log_id", "logged_at", "username", "action", "resource",
                    "patient_id", "status_code", "ip_address",
                    F.lit(total).cast("bigint").alias("total")))


ACCESS_LOG_SEARCH_SQL = """
WITH m AS (SELECT *, row_number() OVER (ORDER BY logged_at DESC, log_id DESC) AS position,
                  count(*) OVER () AS total FROM access_logs)
SELECT position, log_id, logged_at, username, action, resource, patient_id, status_code,
       ip_address, total FROM m WHERE position BETWEEN 1 AND 100
"""


def phi_access_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that touched a protected record, with its type and patient."""
    logs = Tables(spark, data_dir)["access_logs"]
    kind = phi_type(F.col("resource"))
    return (logs.select("log_id", kind.alias("phi_type"),
                        phi_patient_id(F.col("resource")).alias("path_patient_id"),
                        "username", "logged_at")
            .where(F.col("phi_type").isNotNull()))


PHI_ACCESS_ATTRIBUTION_SQL = """
WITH m AS (SELECT log_id, username, logged_at, resource,
  CASE WHEN regexp_matches(resource, '/api/v1/patients/([^/]+)') THEN 'patient'
       WHEN regexp_matches(resource, '/api/v1/imaging/studies/([^/]+)') THEN 'imaging'
       WHEN regexp_matches(resource, '/api/v1/ml/.*/notes') THEN 'clinical_notes'
       WHEN regexp_matches(resource, '/api/v1/compliance') THEN 'compliance' END AS phi_type,
  CASE WHEN regexp_matches(resource, '/api/v1/patients/([^/]+)')
            THEN regexp_extract(resource, '/api/v1/patients/([^/]+)', 1)
       WHEN regexp_matches(resource, '/api/v1/imaging/studies/([^/]+)')
            THEN regexp_extract(resource, '/api/v1/imaging/studies/([^/]+)', 1) END AS g
  FROM access_logs)
SELECT log_id, phi_type, CASE WHEN starts_with(g, '?') THEN NULL ELSE g END AS path_patient_id,
       username, logged_at
FROM m WHERE phi_type IS NOT NULL
"""

ACCESS_LOG_RETENTION_DAYS = 2190


def purge_cutoff(as_of: str, days: int) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)


def access_log_purge(spark: SparkSession, data_dir: str, as_of: str = "2030-07-01 00:00:00",
                     days: int = ACCESS_LOG_RETENTION_DAYS, store_dir: str | None = None) -> DataFrame:
    """Remove the rows older than the retention period from the stored access
    log, and report the cut-off, the rows removed and those that remain.

    Only months with such rows are rewritten, and a second run with the same
    ``store_dir`` finds none.  The landed table stays as it is.
    """
    store_dir = store_dir or run_dir(spark, "access_log")
    log = kept_table(spark, store_dir, data_dir, "access_logs")
    cutoff = purge_cutoff(as_of, days)
    due = F.col("logged_at") < ntz_literal(cutoff)
    rows = log.read()
    purged, kept = rows.agg(F.count_if(due), F.count_if(~due)).first()
    log.change(rows.where(due), lambda stored: stored.where(~due))
    append_log(spark, f"{store_dir}/_purge_jobs", {"table": "access_logs", "cutoff": cutoff, "purged": purged, "kept": kept})
    return spark.createDataFrame([(cutoff, purged, kept)], "cutoff timestamp_ntz, purged long, kept long")


ACCESS_LOG_PURGE_SQL = """
SELECT TIMESTAMP '2030-07-01 00:00:00' - INTERVAL 2190 DAY AS cutoff,
       count(*) FILTER (WHERE logged_at < TIMESTAMP '2030-07-01 00:00:00' - INTERVAL 2190 DAY) AS purged,
       count(*) FILTER (WHERE logged_at >= TIMESTAMP '2030-07-01 00:00:00' - INTERVAL 2190 DAY) AS kept
FROM access_logs
"""
