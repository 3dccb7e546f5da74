"""Who is told about which alert: stored model and stream alerts matched to the
recipients of their hospital, and the notification log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import digits_only, mask_contact
from wardlake.operators.latest import current_admissions
from wardlake.plans.messages import alert_fanout_batch
from wardlake.plans.scores import model_alerts
from wardlake.session import run_dir
from wardlake.sources.lake import path_exists
from wardlake.sources.tables import Tables

# From the least to the most severe.
SEVERITY_ORDER = ["low", "medium", "high", "critical"]
NOTIFICATION_KEY = ["source", "alert_key", "pref_id", "channel"]


def severity_rank(severity: Column) -> Column:
    """1 to 4; null for an unknown severity."""
    place = F.array_position(F.array(*map(F.lit, SEVERITY_ORDER)), severity)
    return F.when(place > 0, place)


def alert_message(alert_type: Column, risk: Column) -> Column:
    """Readable line of an alert: its type and its risk in per cent."""
    words = F.regexp_replace(alert_type, "_", " ")
    return F.concat(F.upper(F.substring(words, 1, 1)), words.substr(F.lit(2), F.length(words)),
                    F.when(risk.isNotNull(), F.format_string(": risk %.0f %%", risk * 100)).otherwise(""))


def with_tenant(alerts: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """``alerts`` with the hospital of their current admission, else of their
    patient; alerts without either are dropped."""
    stays = current_admissions(admissions, ["admission_id", "tenant_id"]).withColumnRenamed("tenant_id", "_stay_tenant")
    people = patients.select("patient_id", F.col("tenant_id").alias("_patient_tenant"))
    return (alerts.join(stays, "admission_id", "left").join(people, "patient_id", "left")
            .withColumn("tenant_id", F.coalesce("_stay_tenant", "_patient_tenant")).drop("_stay_tenant", "_patient_tenant")
            .where(F.col("tenant_id").isNotNull()))


def recipients(preferences: DataFrame, tenants: DataFrame) -> DataFrame:
    """One row per address: ``tenant_id``, ``pref_id``, ``channel``, the masked
    address and the least severity it is told about.

    A hospital without any preference gets the contact address of its own
    record for critical alerts, as preference 0.
    """
    wanted = F.coalesce(severity_rank(F.col("alert_min_severity")), F.lit(len(SEVERITY_ORDER)))
    ways = {"email": ("email_enabled", "user_email", mask_contact(F.col("user_email"))),
            "sms": ("sms_enabled", "phone", mask_contact(digits_only(F.col("phone"))))}
    channels = F.array(*[F.when(F.col(enabled) & (F.col(address) != ""), F.struct(F.lit(name).alias("channel"), masked.alias("recipient_masked")))
                         for name, (enabled, address, masked) in ways.items()])
    own = preferences.select("tenant_id", "pref_id", F.inline(F.array_compact(channels)), wanted.alias("least"))
    contact = F.col("contact_email")
    fallback = tenants.where(contact != "").join(preferences, "tenant_id", "left_anti").select(
        "tenant_id", F.lit(0).cast("long").alias("pref_id"), F.lit("email").alias("channel"), mask_contact(contact).alias("recipient_masked"),
        F.lit(len(SEVERITY_ORDER)).alias("least"))
    return own.unionByName(fallback)


def routed(alerts: DataFrame, told: DataFrame, floor: str = "high") -> DataFrame:
    """A row per alert and recipient whose least severity it reaches.
    ``alerts`` hold a ``tenant_id``; those below ``floor`` are left out."""
    ranked = alerts.withColumn("rank", severity_rank(F.col("severity"))).where(F.col("rank") >= SEVERITY_ORDER.index(floor) + 1)
    return ranked.join(told, "tenant_id").where(F.col("rank") >= F.col("least")).drop("rank", "least")


def queue_notifications(rows: DataFrame, log_dir: str) -> None:
    """Append the notifications that the log does not have yet, as queued."""
    spark = rows.sparkSession
    new = rows.withColumns({"status": F.lit("queued"), "queued_at": F.localtimestamp()})
    if path_exists(spark, log_dir):
        new = new.join(spark.read.parquet(log_dir).select(*NOTIFICATION_KEY), NOTIFICATION_KEY, "left_anti")
    new.write.mode("append").parquet(log_dir)


def alert_notification_routing(spark: SparkSession, data_dir: str, floor: str = "high", log_dir: str | None = None) -> DataFrame:
    """Notifications of the model alerts and the stream alerts, each queued once
    in the log at ``log_dir`` with a readable message and no plain address."""
    t = Tables(spark, data_dir)
    log_dir = log_dir or run_dir(spark, "notifications")
    columns = ["alert_type", "severity", "risk_score", "patient_id", "admission_id"]
    model = model_alerts(spark, data_dir).select(
        F.lit("model").alias("source"), F.concat_ws(":", "alert_type", "admission_id").alias("alert_key"), *columns)
    stream = alert_fanout_batch(spark, data_dir).select(F.lit("stream").alias("source"), F.col("alert_id").alias("alert_key"), *columns)
    alerts = with_tenant(model.unionByName(stream), t["admissions"], t["patients"])
    rows = routed(alerts, recipients(t["notification_preferences"], t["tenants"]), floor)
    queue_notifications(rows.select(*NOTIFICATION_KEY, "tenant_id", "alert_type", "severity", "recipient_masked",
                                    alert_message(F.col("alert_type"), F.col("risk_score")).alias("message")), log_dir)
    return spark.read.parquet(log_dir).select(*NOTIFICATION_KEY, "tenant_id", "alert_type", "severity", "recipient_masked")
