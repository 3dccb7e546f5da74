import pytest

from tests.oracle import assert_same_rows, duck_frame
from wardlake.plans import marts as m

CASES = [
    (m.clean_patients, m.CLEAN_PATIENTS_SQL, ["patient_id"]),
    (m.silver_admissions, m.SILVER_ADMISSIONS_SQL, ["admission_id"]),
    (m.gold_admission_summary, m.GOLD_ADMISSION_SUMMARY_SQL, ["admission_id"]),
    (m.gold_department_stats, m.GOLD_DEPARTMENT_STATS_SQL, ["department"]),
    (m.data_quality_checks, m.DATA_QUALITY_CHECKS_SQL, ["check_name"]),
    (m.validation_report, m.VALIDATION_REPORT_SQL, ["table_name", "rule", "column_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duck_frame(sf001, sql), key)


def test_odd_tables(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(m.gold_admission_summary(spark, odd), duck_frame(odd, m.GOLD_ADMISSION_SUMMARY_SQL),
                     ["admission_id"])
    assert_same_rows(m.validation_report(spark, odd), duck_frame(odd, m.VALIDATION_REPORT_SQL),
                     ["table_name", "rule", "column_name"])


def test_writes_and_registry(spark, sf0001, tmp_path):
    from wardlake.plans import dashboards, usage
    from wardlake.sources.lake import Catalog
    out = str(tmp_path / "gold")
    g = m.gold_admission_summary(spark, sf0001, out)
    assert g.count() == m.gold_admission_summary(spark, sf0001).count()
    m.gold_department_stats(spark, sf0001, out)
    lk = str(tmp_path / "lake")
    m.silver_admissions(spark, sf0001, lk)
    m.silver_admissions(spark, sf0001, lk)
    cur = Catalog(spark, lk).current().collect()
    assert [(r.layer, r.table_name, r.version) for r in cur] == [("silver", "admissions", 2)]
    summ = str(tmp_path / "usage")
    first = usage.usage_monthly_summary(spark, sf0001, summ).count()
    assert usage.usage_monthly_summary(spark, sf0001, summ).count() == first
    arch = str(tmp_path / "arch")
    dashboards.weekly_tenant_report(spark, sf0001, archive_dir=arch)
    assert spark.read.parquet(arch).count() == 1
