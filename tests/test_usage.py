import pytest

from tests.oracle import assert_same_rows, duck_frame
from wardlake.plans import usage as u

CASES = [
    (u.usage_monthly_summary, u.USAGE_MONTHLY_SUMMARY_SQL, ["tenant_id", "period_month", "metric"]),
    (u.monthly_bill_estimate, u.MONTHLY_BILL_ESTIMATE_SQL, ["tenant_id", "period_month"]),
    (u.tenant_quota_status, u.TENANT_QUOTA_STATUS_SQL, ["tenant_id", "metric"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duck_frame(sf001, sql), key)


def test_overage_example():
    # 260,000 calls on the professional plan: 10,000 over the quota.
    over = max(260000 - u.PLAN_LIMITS["professional"]["api_calls"], 0) / 1000 * u.OVERAGE_PER_THOUSAND
    assert over == 100.0 and u.PLAN_PRICES["professional"] + over == 999.0
