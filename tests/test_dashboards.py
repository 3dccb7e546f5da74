import pytest

from tests.oracle import assert_same_rows, duck_frame
from wardlake.plans import dashboards as d

CASES = [
    (d.kpi_overview, d.KPI_OVERVIEW_SQL, None),
    (d.analytics_summary, d.ANALYTICS_SUMMARY_SQL, None),
    (d.category_frequencies, d.CATEGORY_FREQUENCIES_SQL, ["dimension", "value"]),
    (d.group_rates, d.GROUP_RATES_SQL, ["measure", "group_value"]),
    (d.contingency_tables, d.CONTINGENCY_TABLES_SQL, ["table_name", "row_value", "col_value"]),
    (d.los_box_by_department, d.LOS_BOX_BY_DEPARTMENT_SQL, ["department"]),
    (d.lab_value_histogram, d.LAB_VALUE_HISTOGRAM_SQL, ["test_name", "bin"]),
    (d.top_codes_by_department, d.TOP_CODES_BY_DEPARTMENT_SQL, ["kind", "department", "code"]),
    (d.monthly_admission_trend, d.MONTHLY_ADMISSION_TREND_SQL, ["admission_month"]),
    (d.child_table_stats, d.CHILD_TABLE_STATS_SQL, ["table_name"]),
    (d.patient_utilisation, d.PATIENT_UTILISATION_SQL, ["patient_id"]),
    (d.age_and_risk_bands, d.AGE_AND_RISK_BANDS_SQL, ["band_kind", "band"]),
    (d.dashboard_filter_cascade, d.DASHBOARD_FILTER_CASCADE_SQL, ["table_name"]),
    (d.patient_record_view, d.PATIENT_RECORD_VIEW_SQL, ["patient_id"]),
    (d.weekly_tenant_report, d.WEEKLY_TENANT_REPORT_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duck_frame(sf001, sql), key)


def test_approximate_quantiles_within_rank_error(spark, sf001):
    import math

    import numpy as np
    cur = duck_frame(sf001, """
        WITH cur AS (SELECT * FROM admissions WHERE admission_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1)
        SELECT department, CAST(date_trunc('month', coalesce(try_strptime(admission_date, '%Y-%m-%d %H:%M:%S'),
               try_strptime(admission_date, '%Y-%m-%d'))) AS DATE) AS month, length_of_stay
        FROM cur WHERE department IS NOT NULL AND length_of_stay IS NOT NULL""").dropna(subset=["month"])
    groups = {(d, m.date()): np.sort(g.length_of_stay.values) for (d, m), g in cur.groupby(["department", "month"])}
    rows = d.los_quantiles_approx(spark, sf001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        v = groups[(r.department, r.month)]
        n = len(v)
        assert r.n == n
        for q, val in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)):
            assert val in set(v.tolist())
            assert np.sum(v < val) <= q * n + 0.01 * n + 1e-9
            assert np.sum(v <= val) >= q * n - 0.01 * n - 1e-9
        assert not math.isnan(r.q50)


def test_approximate_distinct_patients_within_bound(spark, sf001):
    import math
    exact = duck_frame(sf001, """
        WITH cur AS (SELECT * FROM admissions WHERE admission_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1)
        SELECT tenant_id, CAST(date_trunc('month', coalesce(try_strptime(admission_date, '%Y-%m-%d %H:%M:%S'),
               try_strptime(admission_date, '%Y-%m-%d'))) AS DATE) AS month,
               count(*) AS admissions, count(DISTINCT patient_id) AS patients
        FROM cur WHERE patient_id IS NOT NULL GROUP BY 1, 2""").dropna(subset=["month"])
    want = {(r.tenant_id, r.month.date()): (r.admissions, r.patients) for r in exact.itertuples()}
    rows = d.monthly_distinct_patients_approx(spark, sf001).collect()
    assert len(rows) == len(want)
    for r in rows:
        adm, pat = want[(r.tenant_id, r.month)]
        assert r.admissions == adm
        assert abs(r.distinct_patients - pat) <= math.ceil(0.05 * pat)


def test_crosstab_keeps_similar_values_apart(spark):
    from wardlake.operators.stats import crosstab
    rows = [("a", "Emergency"), ("a", "emergency"), ("b", "x.y"), ("b", "x.y"), (None, "z"), ("c", None)]
    got = {(r.row_value, r.col_value): r.n for r in crosstab(spark.createDataFrame(rows, "r string, c string"), "r", "c", "t").collect()}
    assert got == {("a", "Emergency"): 1, ("a", "emergency"): 1, ("a", "x.y"): 0,
                   ("b", "Emergency"): 0, ("b", "emergency"): 0, ("b", "x.y"): 2}


def test_patient_cards_match_sql(spark, sf001):
    assert_same_rows(d.patient_summary_cards(spark, sf001), duck_frame(sf001, d.PATIENT_SUMMARY_CARDS_SQL), ["mean_age"])
