"""Clinical scores and alert rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _points(*rules: tuple[Column, int]) -> Column:
    """First matching rule gives its points; null signal or no match gives 0."""
    expr = None
    for cond, pts in rules:
        expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
    return F.coalesce(expr.otherwise(F.lit(0)), F.lit(0))


def news_score(heart_rate: Column, respiratory_rate: Column, temperature_c: Column,
               systolic_bp: Column, spo2: Column) -> Column:
    """Early-warning (NEWS-style) score from five signals; a null signal adds 0."""
    hr, rr, t, sbp, sat = heart_rate, respiratory_rate, temperature_c, systolic_bp, spo2
    hr_pts = _points(((hr <= 40) | (hr >= 131), 3), ((hr <= 50) | (hr >= 111), 2),
                     ((hr <= 60) | (hr >= 101), 1))
    rr_pts = _points(((rr <= 8) | (rr >= 25), 3), (rr >= 21, 2), (rr >= 19, 1))
    t_pts = _points((t <= 35.0, 3), (t >= 39.1, 2), (t >= 38.1, 1))
    sbp_pts = _points(((sbp <= 90) | (sbp >= 220), 3), (sbp <= 100, 2), (sbp <= 110, 1))
    sat_pts = _points((sat <= 91, 3), (sat <= 93, 2), (sat <= 95, 1))
    return (hr_pts + rr_pts + t_pts + sbp_pts + sat_pts).cast("int")


def news_score_of(prefix: str = "") -> Column:
    """NEWS score of the standard vital-sign columns of a row."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return news_score(c("heart_rate"), c("respiratory_rate"), c("temperature_c"),
                      c("systolic_bp"), c("spo2"))


# Vital-sign alert rules: per signal, ordered (comparison, threshold, severity,
# risk score); the first matching line applies.
VITAL_ALERT_RULES = {
    "heart_rate": [(">=", 140, "critical", 0.9), (">=", 120, "high", 0.75)],
    "respiratory_rate": [(">=", 28, "critical", 0.88), (">=", 22, "high", 0.7)],
    "temperature_c": [(">=", 39.5, "critical", 0.87), (">=", 38.5, "high", 0.68)],
    "lactate": [(">=", 4, "critical", 0.9), (">=", 2, "high", 0.7)],
    "systolic_bp": [(">=", 180, "critical", 0.85), ("<=", 90, "critical", 0.82),
                    (">=", 160, "high", 0.72)],
    "spo2": [("<=", 88, "critical", 0.92), ("<=", 92, "high", 0.78)],
}


def vital_alert(key: Column, value: Column) -> Column:
    """STRUCT<severity, risk_score> of the first matching rule, or null.

    ``key`` names the signal; an unknown key or a null value gives null.
    """
    expr = None
    for signal, rules in VITAL_ALERT_RULES.items():
        for op, threshold, severity, risk in rules:
            hit = (value >= F.lit(threshold)) if op == ">=" else (value <= F.lit(threshold))
            cond = (key == F.lit(signal)) & hit
            result = F.struct(F.lit(severity).alias("severity"), F.lit(risk).alias("risk_score"))
            expr = F.when(cond, result) if expr is None else expr.when(cond, result)
    return expr


# Readmission alert threshold by department, exact value as stored; any other
# department (or null) uses the default.
DEPARTMENT_THRESHOLDS = {
    "Cardiology": 0.75, "Neurology": 0.70, "Oncology": 0.72, "Orthopedics": 0.68,
    "Internal Medicine": 0.70, "Pediatrics": 0.65, "Surgery": 0.73, "Psychiatry": 0.68,
}
DEFAULT_THRESHOLD = 0.7


def department_threshold(department: Column) -> Column:
    pairs = []
    for name, thr in DEPARTMENT_THRESHOLDS.items():
        pairs += [F.lit(name), F.lit(thr)]
    return F.coalesce(F.create_map(*pairs)[department], F.lit(DEFAULT_THRESHOLD))
