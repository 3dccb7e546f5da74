"""Alert notifications, the audit trail, the patient directory and the training report."""

import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_frame
from wardlake.plans import  notifications, training_report
from wardlake.streaming import audit


def masked(value):
    if "@" in value:
        name, _, rest = value.partition("@")
        return f"{name[:2]}***@{rest}"
    return value[:4] + "***" if len(value) > 4 else "***"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_trail_survives_a_restart(spark, sf0001, folder, tmp_path):
    data, trail = sf0001.replace("sf0.001", folder), str(tmp_path / "audit")
    expected = duck_frame(data, audit.AUDIT_TRAIL_SQL)
    assert_same_rows(audit.audit_trail_append(spark, data, trail), expected, ["log_id"])
    files = set(spark.read.parquet(f"{trail}/trail").inputFiles())
    assert_same_rows(audit.audit_trail_append(spark, data, trail), expected, ["log_id"])
    assert files <= set(spark.read.parquet(f"{trail}/trail").inputFiles())


def test_audit_action_names(spark):
    rows = spark.createDataFrame([(1, None, "u", "r", "GET", "/api/v1/patients/PT1", 403, "ip"), (2, None, "u", "r", "POST", "/api//x/", 200, "ip"),
                                  (3, None, "u", "r", "GET", "/API/v1", 200, "ip")],
                                 "log_id long, logged_at timestamp_ntz, username string, role string, http_method string, resource string, status_code int, ip_address string")
    found = [(r.action, r.resource_type, r.patient_id) for r in audit.audit_rows(rows).orderBy("log_id").collect()]
    assert found == [("denied_get_api_v1_patients_PT1", "patient", "PT1"), ("post_api__x", "api", None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_report(spark, sf0001, folder):
    data = sf0001.replace("sf0.001", folder)
    assert_same_rows(training_report.model_training_report(spark, data), duck_frame(data, training_report.MODEL_TRAINING_REPORT_SQL), ["model_id"])


def test_figures_of_any_json(spark):
    texts = ['{"test": {"auc": 0.5}}', '{"test": {"auc": "0.5"}}', '{"test": {"auc": null}, "auc": 1}', '{"train": {"auc": 1}}', '{"test": {"auc": 1}}',
             '{"test": {"auc": true}}', '{"test": {"auc": 1e-3}}', '{"test": [1]}', '{"test', None, "7"]
    found = spark.createDataFrame(enumerate(texts), "i int, m string").select("i", training_report.figure(F.try_parse_json("m"), "test.auc").alias("x"))
    assert [r.x for r in found.orderBy("i").collect()] == [0.5, None, None, None, 1.0, None, 0.001, None, None, None, None]
