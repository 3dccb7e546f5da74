"""Access-log Column functions: endpoint templates, attack patterns and the
protected record a request path touches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paths that are never rate limited.
RATE_EXEMPT_PATHS = ["/health", "/docs", "/openapi.json", "/redoc"]
# Per-minute request limits: login-type paths and everything else.
STRICT_RATE_PATHS = ["/api/v1/auth/login", "/api/v1/auth/mfa/verify"]
STRICT_RATE_LIMIT = 10
DEFAULT_RATE_LIMIT = 120


def rate_limit(resource: Column) -> Column:
    return F.when(resource.isin(STRICT_RATE_PATHS), F.lit(STRICT_RATE_LIMIT)) \
        .otherwise(F.lit(DEFAULT_RATE_LIMIT)).cast("int")


def client_key(ip_address: Column) -> Column:
    return F.coalesce(ip_address, F.lit("unknown"))


def endpoint_template(resource: Column) -> Column:
    """Collapse an API path: a numeric 4th part becomes '{id}', parts past the
    6th are cut; paths outside /api/v1/ are unchanged."""
    parts = F.split(resource, "/", -1)
    templ = F.transform(parts, lambda p, i: F.when((i == 4) & p.rlike("^[0-9]+$"),
                                                    F.lit("{id}")).otherwise(p))
    collapsed = F.array_join(F.slice(templ, 1, 6), "/")
    return F.when(resource.startswith("/api/v1/"), collapsed).otherwise(resource)


# Attack-pattern classes: (name, regular expression, case-insensitive).
ATTACK_PATTERNS = [
    ("sql_injection", r"union\s+select|drop\s+table|;\s*--|or\s+1\s*=\s*1", True),
    ("xss", r"<script|javascript:|onerror\s*=", True),
    ("traversal", r"\.\./|\.\.\\|%2e%2e", False),
    ("system_file", r"/etc/passwd|/proc/self", True),
]


def request_text(resource: Column, query_string: Column) -> Column:
    return F.when(query_string.isNull(), resource) \
        .otherwise(F.concat(resource, F.lit("?"), query_string))


def attack_flags(text: Column) -> list[Column]:
    """One boolean Column per attack class, named after it."""
    out = []
    for name, pattern, ci in ATTACK_PATTERNS:
        rx = ("(?i)" if ci else "") + pattern
        out.append(F.coalesce(text.rlike(rx), F.lit(False)).alias(name))
    return out


# Protected-record patterns tried in order on the request path; the first match
# names the record type, and its group (when present) the patient.
PHI_PATTERNS = [
    (r"/api/v1/patients/([^/]+)", "patient", True),
    (r"/api/v1/imaging/studies/([^/]+)", "imaging", True),
    (r"/api/v1/ml/.*/notes", "clinical_notes", False),
    (r"/api/v1/compliance", "compliance", False),
]


def phi_type(resource: Column) -> Column:
    expr = None
    for rx, kind, _ in PHI_PATTERNS:
        cond = resource.rlike(rx)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def phi_patient_id(resource: Column) -> Column:
    expr = None
    for rx, _, has_group in PHI_PATTERNS:
        cond = resource.rlike(rx)
        if has_group:
            group = F.regexp_extract(resource, rx, 1)
            value = F.when(group.startswith("?"), F.lit(None).cast("string")).otherwise(group)
        else:
            value = F.lit(None).cast("string")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr
