"""Table access by name.

Every raw table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
return lazy DataFrames so that Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLINICAL_TABLES = ["patients", "admissions", "diagnoses", "medications",
                   "lab_results", "vital_signs", "clinical_notes"]

# Primary key of each clinical table (admissions are keyed per landing row by
# (batch_id, line_no); the warehouse key is admission_id).
TABLE_KEYS = {
    "patients": "patient_id",
    "admissions": "admission_id",
    "diagnoses": "diagnosis_id",
    "medications": "medication_id",
    "lab_results": "lab_id",
    "vital_signs": "vital_id",
    "clinical_notes": "note_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy, cached-by-name access to the tables of one folder; ``overrides``
    replaces named tables by given frames (e.g. a freshly written score log)."""

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {k: v for k, v in (overrides or {}).items() if v is not None}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]


# Declared schemas for stream reads (file streams need one; no inference).
VITAL_SIGNS_SCHEMA = T.StructType([
    T.StructField("vital_id", T.LongType()),
    T.StructField("admission_id", T.StringType()),
    T.StructField("heart_rate", T.IntegerType()),
    T.StructField("respiratory_rate", T.IntegerType()),
    T.StructField("systolic_bp", T.IntegerType()),
    T.StructField("diastolic_bp", T.IntegerType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("spo2", T.IntegerType()),
    T.StructField("lactate", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

ACCESS_LOGS_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("http_method", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("query_string", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("ip_address", T.StringType()),
])

HEALTH_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_seq", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

PATIENTS_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()), T.StructField("tenant_id", T.StringType()),
    T.StructField("full_name", T.StringType()), T.StructField("national_id", T.StringType()),
    T.StructField("birth_date", T.DateType()), T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()), T.StructField("blood_type", T.StringType()),
    T.StructField("bmi", T.DoubleType()), T.StructField("smoking_status", T.StringType()),
    T.StructField("diabetes", T.IntegerType()), T.StructField("hypertension", T.IntegerType()),
    T.StructField("phone", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ADMISSIONS_SCHEMA = T.StructType([
    T.StructField("admission_id", T.StringType()), T.StructField("patient_id", T.StringType()),
    T.StructField("admission_date", T.StringType()), T.StructField("discharge_date", T.StringType()),
    T.StructField("department", T.StringType()), T.StructField("admission_type", T.StringType()),
    T.StructField("length_of_stay", T.IntegerType()), T.StructField("icu_required", T.IntegerType()),
    T.StructField("readmission_flag", T.IntegerType()), T.StructField("mortality_flag", T.IntegerType()),
    T.StructField("sepsis_flag", T.IntegerType()), T.StructField("tenant_id", T.StringType()),
    T.StructField("batch_id", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

DIAGNOSES_SCHEMA = T.StructType([
    T.StructField("diagnosis_id", T.StringType()), T.StructField("admission_id", T.StringType()),
    T.StructField("icd_code", T.StringType()), T.StructField("diagnosis_description", T.StringType()),
    T.StructField("primary_diagnosis", T.BooleanType()),
])

MEDICATIONS_SCHEMA = T.StructType([
    T.StructField("medication_id", T.StringType()), T.StructField("admission_id", T.StringType()),
    T.StructField("medication_name", T.StringType()), T.StructField("dosage", T.StringType()),
    T.StructField("frequency", T.StringType()), T.StructField("prescribed_date", T.TimestampNTZType()),
])

LAB_RESULTS_SCHEMA = T.StructType([
    T.StructField("lab_id", T.StringType()), T.StructField("admission_id", T.StringType()),
    T.StructField("test_name", T.StringType()), T.StructField("result_value", T.DoubleType()),
    T.StructField("unit", T.StringType()), T.StructField("test_date", T.TimestampNTZType()),
    T.StructField("abnormal_flag", T.IntegerType()),
])

CLINICAL_NOTES_SCHEMA = T.StructType([
    T.StructField("note_id", T.StringType()), T.StructField("admission_id", T.StringType()),
    T.StructField("note_type", T.StringType()), T.StructField("note_text", T.StringType()),
    T.StructField("authored_at", T.TimestampNTZType()),
])

CLINICAL_SCHEMAS = {
    "patients": PATIENTS_SCHEMA, "admissions": ADMISSIONS_SCHEMA, "diagnoses": DIAGNOSES_SCHEMA,
    "medications": MEDICATIONS_SCHEMA, "lab_results": LAB_RESULTS_SCHEMA,
    "vital_signs": VITAL_SIGNS_SCHEMA, "clinical_notes": CLINICAL_NOTES_SCHEMA,
}


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a clinical table with its declared schema (no inference)."""
    return spark.read.schema(CLINICAL_SCHEMAS[name]).parquet(table_path(data_dir, name))


STREAM_SCHEMAS = {
    "vital_signs": VITAL_SIGNS_SCHEMA,
    "access_logs": ACCESS_LOGS_SCHEMA,
    "health_messages": HEALTH_MESSAGES_SCHEMA,
}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A table stored as a folder of files is streamed file by file as files
    arrive; a table stored as one file is picked from its folder by name.
    """
    schema = STREAM_SCHEMAS.get(name) or CLINICAL_SCHEMAS[name]
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(data_dir.rstrip("/"))
