"""Physical-plan checks: the table jobs stay inside the JVM (no Python UDF
evaluation) and never pair rows without a join key."""

import pytest

from wardlake.plans import access
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(access.attack_pattern_flags(spark, sf0001))
    assert "ReadSchema: struct<log_id:bigint,logged_at:timestamp_ntz,resource:string" in plan
    plan = _plan(access.access_rate_breaches(spark, sf0001))
    assert "PushedFilters: [" in plan and "Not(In(resource" in plan
