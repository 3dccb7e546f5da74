import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_frame
from wardlake.plans import access as a

CASES = [
    (a.access_rate_breaches, a.ACCESS_RATE_BREACHES_SQL, ["log_id"]),
    (a.error_rate_windows, a.ERROR_RATE_WINDOWS_SQL, ["window_start"]),
    (a.request_metrics, a.REQUEST_METRICS_SQL, ["metric", "http_method", "endpoint", "status", "le"]),
    (a.attack_pattern_flags, a.ATTACK_PATTERN_FLAGS_SQL, ["log_id"]),
    (a.access_log_search, a.ACCESS_LOG_SEARCH_SQL, ["position"]),
    (a.phi_access_attribution, a.PHI_ACCESS_ATTRIBUTION_SQL, ["log_id"]),
    (a.access_log_purge, a.ACCESS_LOG_PURGE_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duck_frame(sf001, sql), key)


def test_rate_breaches_exist_for_burst_client(spark, sf001):
    rows = a.access_rate_breaches(spark, sf001).select("ip_address").distinct().collect()
    assert rows, "the bursting client should breach its limit"


def test_rate_window_edges(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, 0, 0, 59, 999999)
    # Made-up requests for the test: 11 logins at one instant, one exactly 60 s later,
    # one 59.999999 s later, and a health check that is never counted.
    rows = [(i, t0, "/api/v1/auth/login", "10.0.0.1") for i in range(11)]
    rows += [(20, t0 + dt.timedelta(seconds=60), "/api/v1/auth/login", "10.0.0.1"),
             (21, t0 + dt.timedelta(seconds=59, microseconds=999999), "/api/v1/auth/login", "10.0.0.1"),
             (22, t0, "/health", "10.0.0.1"), (23, t0, "/api/v1/auth/login", None)]
    logs = spark.createDataFrame(rows, "log_id long, logged_at timestamp_ntz, resource string, ip_address string")
    got = {r.log_id: r.window_count for r in a.rate_window_counts(logs).collect()}
    assert all(got[i] == 11 for i in range(11))
    assert got[21] == 12 and got[20] == 2 and 22 not in got and got[23] == 1
    breaches = logs.transform(a.rate_window_counts).where(F.col("window_count") > 10).count()
    assert breaches == 12
