import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_frame
from wardlake.functions.clinical import news_score
from wardlake.plans import vitals as v

CASES = [
    (v.news_score_readings, v.NEWS_SCORE_READINGS_SQL, ["vital_id"]),
    (v.vitals_admission_aggregate, v.VITALS_ADMISSION_AGGREGATE_SQL, ["admission_id", "signal"]),
    (v.vitals_trailing_monitor, v.VITALS_TRAILING_MONITOR_SQL, ["vital_id"]),
    (v.last_vital_reading, v.LAST_VITAL_READING_SQL, ["admission_id"]),
    (v.vital_sign_threshold_alerts, v.VITAL_SIGN_THRESHOLD_ALERTS_SQL, ["alert_id"]),
    (v.gold_alert_rollup, v.GOLD_ALERT_ROLLUP_SQL, ["severity", "alert_type"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duck_frame(sf001, sql), key)


# Boundary rows of the early-warning score: (hr, rr, temp, sbp, spo2, expected).
NEWS_BOUNDARIES = [
    (40, None, None, None, None, 3), (41, None, None, None, None, 2), (50, None, None, None, None, 2),
    (51, None, None, None, None, 1), (60, None, None, None, None, 1), (61, None, None, None, None, 0),
    (100, None, None, None, None, 0), (101, None, None, None, None, 1), (110, None, None, None, None, 1),
    (111, None, None, None, None, 2), (130, None, None, None, None, 2), (131, None, None, None, None, 3),
    (None, 8, None, None, None, 3), (None, 9, None, None, None, 0), (None, 19, None, None, None, 1),
    (None, 21, None, None, None, 2), (None, 25, None, None, None, 3),
    (None, None, 35.0, None, None, 3), (None, None, 38.1, None, None, 1),
    (None, None, 39.1, None, None, 2), (None, None, 37.0, None, None, 0),
    (None, None, None, 90, None, 3), (None, None, None, 100, None, 2), (None, None, None, 110, None, 1),
    (None, None, None, 111, None, 0), (None, None, None, 220, None, 3),
    (None, None, None, None, 91, 3), (None, None, None, None, 93, 2), (None, None, None, None, 95, 1),
    (None, None, None, None, 96, 0), (None, None, None, None, None, 0),
]


def test_news_boundaries(spark):
    df = spark.createDataFrame(NEWS_BOUNDARIES, "hr int, rr int, t double, sbp int, sat int, want int")
    got = df.select(news_score(F.col("hr"), F.col("rr"), F.col("t"), F.col("sbp"), F.col("sat"))
                    .alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), [tuple(r) for r in got if r.got != r.want]


def test_trailing_window_spans_slot_boundary(spark):
    # Readings 6 h apart exactly and one just inside: the window is [t - 6h, t].
    rows = [(1, "A", "2024-01-01 00:00:00"), (2, "A", "2024-01-01 05:59:59"),
            (3, "A", "2024-01-01 06:00:00"), (4, "A", "2024-01-01 12:00:01")]
    df = (spark.createDataFrame(rows, "vital_id long, admission_id string, t string")
          .select("vital_id", "admission_id", F.col("t").cast("timestamp_ntz").alias("recorded_at")))
    out = v.trailing_window(df, "admission_id", 6 * v.HOUR_US, [("n", F.count("*"))])
    got = {r.vital_id: r.n for r in out.collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 1}


def test_trailing_window_matches_brute_force(spark):
    import datetime as dt

    import numpy as np
    rng = np.random.default_rng(11)
    t0 = dt.datetime(2024, 1, 1)
    # Made-up readings for the test: one hot admission over three days, two small ones,
    # repeated timestamps included.
    rows = []
    for i, adm in enumerate(["HOT"] * 400 + ["A"] * 20 + ["B"] * 5):
        minutes = int(rng.integers(0, 3 * 24 * 60)) if i % 10 else 600
        rows.append((i, adm, t0 + dt.timedelta(minutes=minutes)))
    df = spark.createDataFrame(rows, "vital_id long, admission_id string, recorded_at timestamp_ntz")
    got = {r.vital_id: r.n for r in v.trailing_window(df, "admission_id", 6 * v.HOUR_US,
                                                      [("n", F.count("*"))]).collect()}
    six = dt.timedelta(hours=6)
    for vid, adm, ts in rows:
        want = sum(1 for _, a2, t2 in rows if a2 == adm and ts - six <= t2 <= ts)
        assert got[vid] == want, (vid, got[vid], want)
