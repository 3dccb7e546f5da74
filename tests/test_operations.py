import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_frame
from wardlake.plans import operations as op


def test_risk_summary_matches_sql(spark, sf001):
    assert_same_rows(op.risk_summary_by_department(spark, sf001),
                     duck_frame(sf001, op.RISK_SUMMARY_BY_DEPARTMENT_SQL), ["department"])


def test_model_health(spark, sf001):
    rows = {r.model_name: r for r in op.model_health_alerts(spark, sf001).collect()}
    assert set(rows) == {"readmission", "mortality", "sepsis", "deterioration"}
    for r in rows.values():
        assert r.below_floor == (r.auc is not None and r.auc < op.AUC_FLOOR)


def test_routing(spark):
    # Made-up alerts and recipients for the test.
    alerts = spark.createDataFrame([("a", "AD1", "t1", "critical"), ("b", "AD2", "t1", "high"),
                                    ("c", "AD3", "t2", "critical"), ("d", "AD4", "t1", "medium")],
                                   "alert_type string, admission_id string, tenant_id string, severity string")
    rec = spark.createDataFrame([("t1", "email", "admin@hospital.ir", "critical", True),
                                 ("t1", "sms", "09121234567", "high", True),
                                 ("t1", "email", "off@x.ir", "low", False),
                                 ("t2", "sms", "", "low", True)],
                                "tenant_id string, channel string, address string, min_severity string, "
                                "enabled boolean")
    got = sorted((r.alert_type, r.channel, r.masked_address) for r in op.route_notifications(alerts, rec).collect())
    assert got == [("a", "email", "ad***@hospital.ir"), ("a", "sms", "0912***"), ("b", "sms", "0912***")]


def test_thresholds(spark):
    now = dt.datetime(2024, 1, 1)
    over = spark.createDataFrame([("Cardiology", 0.5, now), ("Cardiology", 0.6, now + dt.timedelta(1)),
                                  ("Burns", 0.9, now)], "department string, risk_threshold double, "
                                                        "updated_at timestamp_ntz")
    table = {r.department: r.risk_threshold for r in op.threshold_table(spark, over).collect()}
    assert table["Cardiology"] == 0.6 and table["Burns"] == 0.9 and table["Neurology"] == 0.7
    bad = spark.createDataFrame([("X", 1.5, now)], "department string, risk_threshold double, "
                                                   "updated_at timestamp_ntz")
    with pytest.raises(ValueError):
        op.threshold_table(spark, bad)


def test_ack_and_ledgers(spark):
    acks, changed = op.acknowledge(spark, None, "readmission_risk", "AD1", "nurse1")
    acks2, changed2 = op.acknowledge(spark, acks, "readmission_risk", "AD1", "nurse2")
    assert changed and not changed2 and acks2.count() == 1
    holds = spark.createDataFrame([(1, "PT1", None, "litigation", "legal", dt.datetime(2024, 1, 1), None)],
                                  "hold_id long, patient_id string, data_category string, reason string, "
                                  "placed_by string, placed_at timestamp_ntz, released_at timestamp_ntz")
    placed = op.place_hold(spark, holds, 2, None, "lab_results", "audit", "legal")
    assert placed.where("released_at IS NULL").count() == 2
    released = op.release_hold(holds, 1)
    assert released.where("released_at IS NULL").count() == 0
    with pytest.raises(ValueError):
        op.release_hold(released, 1)
    consent = spark.createDataFrame([("PT1", "research", True, "consent", dt.datetime(2024, 1, 1)),
                                     ("PT1", "research", False, "consent", dt.datetime(2024, 2, 1))],
                                    "patient_id string, purpose string, granted boolean, lawful_basis string, "
                                    "recorded_at timestamp_ntz")
    view = op.consent_view(op.record_consent(None, consent)).collect()
    assert len(view) == 1 and view[0].granted is False
    with pytest.raises(ValueError):
        op.record_consent(None, consent.withColumn("lawful_basis", F.lit("whim")))


def test_recent_runs(spark):
    log = spark.createDataFrame([(f"r{i}", "incremental", "success", dt.datetime(2024, 1, 1, i)) for i in range(5)],
                                "run_id string, mode string, status string, finished_at timestamp_ntz")
    assert [r.run_id for r in op.recent_runs(log, 2).collect()] == ["r4", "r3"]


def test_registers_match_sql(spark, sf001):
    assert_same_rows(op.consent_ledger_view(spark, sf001), duck_frame(sf001, op.CONSENT_LEDGER_VIEW_SQL), ["patient_id", "purpose"])
    assert_same_rows(op.tenant_directory(spark, sf001), duck_frame(sf001, op.TENANT_DIRECTORY_SQL), ["tenant_id"])
    assert op.tenant_directory(spark, sf001, None).count() == spark.read.parquet(f"{sf001}/tenants.parquet").count()


def test_consent_state_on_a_day(spark, tmp_path):
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    rows = [(1, "P1", "research", "consent", True, day[0], day[4]), (2, "P1", "research", "Consent", False, day[1], None),
            (3, "P1", "research", "contract", False, day[6], None), (4, "P1", "teaching", None, True, day[0], None),
            (5, None, None, "treatment", None, day[0], None)]
    spark.createDataFrame(rows, "consent_id long, patient_id string, purpose string, lawful_basis string, granted boolean, "
                                "granted_at timestamp_ntz, revoked_at timestamp_ntz").write.parquet(str(tmp_path / "consent_records.parquet"))

    def state(as_of):
        found = op.consent_ledger_view(spark, str(tmp_path), as_of).collect()
        return {r.patient_id: (r.consent_id, r.in_force, r.invalid_records) for r in found}

    assert state(None) == {"P1": (3, False, 1), None: (5, False, 0)}
    assert state(day[3]) == {"P1": (1, True, 1), None: (5, False, 0)}
    assert state(day[5])["P1"] == (1, False, 1)
    assert {(r.consent_id, r.reason) for r in op.invalid_consents(spark, str(tmp_path)).collect()} == {
        (2, "unknown lawful basis"), (4, "no lawful basis")}
