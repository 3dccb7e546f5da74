import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_frame
from wardlake.plans import privacy as pv

CASES = [
    (pv.active_legal_holds, pv.ACTIVE_LEGAL_HOLDS_SQL, ["hold_id"]),
    (pv.contact_masking, pv.CONTACT_MASKING_SQL, ["patient_id"]),
    (pv.notes_encryption, pv.NOTES_ENCRYPTION_SQL, None),
    (pv.retention_purge, pv.RETENTION_PURGE_SQL, ["category"]),
    (pv.erase_patients, pv.ERASE_PATIENTS_SQL, ["table_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duck_frame(sf001, sql), key)


def _py_pseudonym(pid, salt):
    return "PSN-" + hmac.new(salt.encode(), pid.encode(), hashlib.sha256).hexdigest()[:16].upper()


def test_pseudonymize_refuses_held(spark, sf001):
    out = pv.pseudonymize_patients(spark, sf001)
    held = {r.patient_id for r in spark.read.parquet(f"{sf001}/legal_holds.parquet")
            .where("released_at IS NULL AND patient_id IS NOT NULL").collect()}
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/patients.parquet").count()
    for r in rows:
        assert (r.status == "refused_legal_hold") == (r.patient_id in held)
        assert (r.pseudonym is None) == (r.patient_id in held)
    assert len({r.pseudonym for r in rows if r.pseudonym}) == sum(1 for r in rows if r.pseudonym)


def test_anonymize_keeps_other_rows(spark, sf001):
    out = pv.anonymize_patients(spark, sf001)
    src = spark.read.parquet(f"{sf001}/patients.parquet")
    assert out.count() == src.count()
    changed = out.where(F.col("patient_id").startswith("PSN-")).collect()
    assert len(changed) == 3
    assert all(r.full_name is None and r.bmi is None and r.email is None for r in changed)
    assert out.where(F.col("patient_id") == "PT0000000297").count() == 1
