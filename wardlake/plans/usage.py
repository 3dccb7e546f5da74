"""Tenant metering: monthly usage, quota status and bill estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.common import round_half_up
from wardlake.operators.latest import current_admissions, latest_by
from wardlake.sources.lake import VersionedTable, merge_by_keys
from wardlake.sources.tables import Tables

# Plan terms: base monthly price and limits per metered quantity.
PLAN_PRICES = {"starter": 299.00, "professional": 899.00, "enterprise": 2499.00}
PLAN_LIMITS = {
    "starter": {"patients": 5000, "admissions": 20000, "api_calls": 50000},
    "professional": {"patients": 25000, "admissions": 100000, "api_calls": 250000},
    "enterprise": {"patients": 100000, "admissions": 500000, "api_calls": 1000000},
}
# Overage price per 1,000 API calls above the plan quota.
OVERAGE_PER_THOUSAND = 10.0


def _plan_lookup(plan, table: dict) -> F.Column:
    pairs = []
    for name, value in table.items():
        pairs += [F.lit(name), F.lit(value)]
    return F.create_map(*pairs)[plan]


def usage_monthly_summary(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Quantity and record count per tenant, month and metric.  With
    ``summary_dir`` the rows are merged by (tenant_id, period_month, metric)
    into the stored summary table as its next version."""
    u = Tables(spark, data_dir)["usage_records"]
    out = (u.groupBy("tenant_id", F.trunc(F.col("recorded_at").cast("date"), "month").alias("period_month"),
                     "metric")
           .agg(F.sum("quantity").alias("total_quantity"), F.count("*").alias("records")))
    if summary_dir is None:
        return out
    store = VersionedTable(spark, summary_dir)
    store.commit(merge_by_keys(store.read(), out, ["tenant_id", "period_month", "metric"]))
    return store.read()


USAGE_MONTHLY_SUMMARY_SQL = """
SELECT tenant_id, CAST(date_trunc('month', recorded_at) AS DATE) AS period_month, metric,
       sum(quantity) AS total_quantity, count(*) AS records
FROM usage_records GROUP BY 1, 2, 3
"""


def monthly_bill_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan base price plus API-call overage per tenant and month."""
    u = Tables(spark, data_dir)["usage_records"].withColumn(
        "period_month", F.trunc(F.col("recorded_at").cast("date"), "month"))
    per = (u.groupBy("tenant_id", "period_month")
           .agg(F.max(F.struct("recorded_at", "record_id", "plan_id")).alias("_last"),
                F.coalesce(F.sum(F.when(F.col("metric") == "api_calls", F.col("quantity"))),
                           F.lit(0)).cast("bigint").alias("api_calls")))
    quota = F.create_map(*sum([[F.lit(p), F.lit(v["api_calls"])] for p, v in PLAN_LIMITS.items()], []))
    plan = F.col("_last.plan_id")
    base = _plan_lookup(plan, PLAN_PRICES)
    over = F.greatest(F.col("api_calls") - quota[plan], F.lit(0)) / 1000.0 * OVERAGE_PER_THOUSAND
    return per.select("tenant_id", "period_month", plan.alias("plan_id"), "api_calls",
                      round_half_up(base, 2).alias("base_price"), round_half_up(over, 2).alias("overage"),
                      round_half_up(base + over, 2).alias("total"))


def _plans_sql() -> str:
    rows = ", ".join(f"('{p}', {PLAN_PRICES[p]}, {v['patients']}, {v['admissions']}, {v['api_calls']})"
                     for p, v in PLAN_LIMITS.items())
    return f"plans AS (SELECT * FROM (VALUES {rows}) v(plan_id, base_price, patients, admissions, api_calls))"


MONTHLY_BILL_ESTIMATE_SQL = f"""
WITH {_plans_sql()},
m AS (SELECT tenant_id, CAST(date_trunc('month', recorded_at) AS DATE) AS period_month,
             arg_max(plan_id, (recorded_at, record_id)) AS plan_id,
             coalesce(sum(quantity) FILTER (WHERE metric = 'api_calls'), 0) AS api_calls
      FROM usage_records GROUP BY 1, 2)
SELECT m.tenant_id, m.period_month, m.plan_id, CAST(m.api_calls AS BIGINT) AS api_calls,
       round(p.base_price, 2) AS base_price,
       round(greatest(m.api_calls - p.api_calls, 0) / 1000.0 * 10.0, 2) AS overage,
       round(p.base_price + greatest(m.api_calls - p.api_calls, 0) / 1000.0 * 10.0, 2) AS total
FROM m LEFT JOIN plans p ON m.plan_id = p.plan_id
"""


def tenant_quota_status(spark: SparkSession, data_dir: str, month: str = "2024-06-01") -> DataFrame:
    """Usage of patients, admissions and monthly API calls against plan limits."""
    t = Tables(spark, data_dir)
    start = F.lit(month).cast("date")
    end_excl = F.add_months(start, 1)
    u = t["usage_records"].where(F.col("recorded_at") < end_excl.cast("timestamp_ntz"))
    tenants = latest_by(u, ["tenant_id"], ["recorded_at", "record_id"], ["tenant_id", "plan_id"])
    calls = (u.where((F.col("metric") == "api_calls")
                     & (F.col("recorded_at") >= start.cast("timestamp_ntz")))
             .groupBy("tenant_id").agg(F.sum("quantity").alias("api_calls")))
    patients = t["patients"].groupBy("tenant_id").agg(F.count("*").alias("patients"))
    adm = (current_admissions(t["admissions"], ["admission_id", "tenant_id"])
           .groupBy("tenant_id").agg(F.count("*").alias("admissions")))
    wide = (tenants.join(patients, "tenant_id", "left").join(adm, "tenant_id", "left")
            .join(calls, "tenant_id", "left"))
    metrics = ["patients", "admissions", "api_calls"]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"),
                              F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("used"),
                              _plan_lookup(F.col("plan_id"), {p: v[m] for p, v in PLAN_LIMITS.items()})
                              .cast("bigint").alias("quota")) for m in metrics])
    long = wide.select("tenant_id", "plan_id", F.explode(rows).alias("x")).select(
        "tenant_id", "x.metric", "plan_id", "x.used", "x.quota")
    exceeded = F.col("used") >= F.col("quota")
    long = long.select("tenant_id", "metric", "plan_id", "used", "quota",
                       F.greatest(F.col("quota") - F.col("used"), F.lit(0)).alias("remaining"),
                       round_half_up(F.col("used") * 100.0 / F.col("quota"), 1).alias("pct_used"),
                       exceeded.alias("exceeded"))
    any_ex = long.groupBy("tenant_id").agg(F.max(F.col("exceeded").cast("int")).alias("_any"))
    return long.join(any_ex, "tenant_id").withColumn("any_exceeded", F.col("_any") == 1).drop("_any")


TENANT_QUOTA_STATUS_SQL = f"""
WITH {_plans_sql()},
u AS (SELECT * FROM usage_records WHERE recorded_at < TIMESTAMP '2024-07-01 00:00:00'),
t AS (SELECT tenant_id, arg_max(plan_id, (recorded_at, record_id)) AS plan_id FROM u GROUP BY 1),
calls AS (SELECT tenant_id, sum(quantity) AS n FROM u
          WHERE metric = 'api_calls' AND recorded_at >= TIMESTAMP '2024-06-01 00:00:00' GROUP BY 1),
cur AS (SELECT * FROM admissions WHERE admission_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1),
pa AS (SELECT tenant_id, count(*) n FROM patients GROUP BY 1),
ad AS (SELECT tenant_id, count(*) n FROM cur GROUP BY 1),
l AS (SELECT t.tenant_id, 'patients' AS metric, t.plan_id, coalesce(pa.n, 0) AS used, p.patients AS quota
      FROM t JOIN plans p USING (plan_id) LEFT JOIN pa USING (tenant_id)
      UNION ALL
      SELECT t.tenant_id, 'admissions', t.plan_id, coalesce(ad.n, 0), p.admissions
      FROM t JOIN plans p USING (plan_id) LEFT JOIN ad USING (tenant_id)
      UNION ALL
      SELECT t.tenant_id, 'api_calls', t.plan_id, coalesce(calls.n, 0), p.api_calls
      FROM t JOIN plans p USING (plan_id) LEFT JOIN calls USING (tenant_id))
SELECT tenant_id, metric, plan_id, CAST(used AS BIGINT) AS used, CAST(quota AS BIGINT) AS quota,
       CAST(greatest(quota - used, 0) AS BIGINT) AS remaining, round(100.0 * used / quota, 1) AS pct_used,
       used >= quota AS exceeded, bool_or(used >= quota) OVER (PARTITION BY tenant_id) AS any_exceeded
FROM l
"""
