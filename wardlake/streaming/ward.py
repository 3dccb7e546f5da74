"""The live ward board: where every patient is, from admission messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.plans.messages import parse_hl7
from wardlake.session import run_dir
from wardlake.sources.partitioned import PartitionedTable, hash_part
from wardlake.sources.tables import read_stream
from wardlake.streaming.jobs import new_messages

STATUS = {"A01": "admitted", "A03": "discharged"}
ORDER = ["event_time", "msg_seq"]


def stay_states(messages: DataFrame) -> DataFrame:
    """Per stay the newest patient, department and admission or discharge among
    ``messages``, each with its place in the order of events."""
    kind = F.get(F.split("message_type", "\\^"), F.lit(1))
    events = parse_hl7(messages.where("source = 'hl7'"))[0].where(
        F.col("message_type").startswith("ADT") & F.col("admission_id").isNotNull() & F.col("event_time").isNotNull())
    changes = {"patient": F.col("patient_id"), "ward": F.col("department"), "turn": F.when(kind.isin(list(STATUS)), kind)}
    return events.groupBy("admission_id").agg(
        *[F.max(F.when(value.isNotNull(), F.struct(*ORDER, value.alias("value")))).alias(name) for name, value in changes.items()],
        F.max("event_time").alias("last_event_time"), F.count("*").alias("events"))


class WardBoard:
    """Micro-batch handler that merges the states of a batch into the stored
    board.

    The newest of two states does not depend on which arrived first, so late
    messages need no special care.  Each row notes the micro-batch that changed
    it last: a batch replayed after a failure finds its own number and leaves
    the row as it is."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.table = PartitionedTable(spark, f"{out_dir}/board", hash_part("admission_id"))
        self.seen = f"{out_dir}/seen"

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        first = new_messages(df, batch_id, self.seen).persist()
        first.select("message_id").write.mode("overwrite").parquet(f"{self.seen}/batch={batch_id}")
        states = stay_states(first).withColumn("batch", F.lit(batch_id).cast("long"))
        if self.table.exists():
            applied = self.table.read().where(F.col("batch") >= batch_id).select("admission_id")
            states = states.join(applied, "admission_id", "left_anti").persist()
            self.table.change(states, lambda stored: stored.unionByName(states).groupBy("admission_id").agg(
                *[F.max(c).alias(c) for c in ("patient", "ward", "turn", "last_event_time")], F.sum("events").alias("events"), F.max("batch").alias("batch")))
            states.unpersist()
        else:
            self.table.commit(states)
        first.unpersist()


def live_ward_board(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the board in ``out_dir`` up to date with the message stream and
    return it, one row per stay.  A restart continues from the checkpoint."""
    out_dir = out_dir or run_dir(spark, "ward_board")
    board = WardBoard(spark, out_dir)
    (read_stream(spark, data_dir, "health_messages", max_files_per_trigger).writeStream.foreachBatch(board)
     .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return board.table.read().select(
        "admission_id", F.col("patient.value").alias("patient_id"), F.col("ward.value").alias("department"),
        F.when(F.col("turn.value") == "A03", STATUS["A03"]).otherwise(STATUS["A01"]).alias("status"), "last_event_time", "events")


LIVE_WARD_BOARD_SQL = r"""
WITH first AS (SELECT * FROM health_messages QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY msg_seq) = 1),
l AS (SELECT msg_seq, list_filter(list_transform(regexp_split_to_array(body, '[\r\n]'), lambda x: trim(x)), lambda x: x <> '') AS lines
      FROM first WHERE source = 'hl7'),
s AS (SELECT msg_seq, string_split(lines[1], '|') AS msh, string_split(list_filter(lines, lambda x: starts_with(x, 'PID|'))[1], '|') AS pid,
             string_split(list_filter(lines, lambda x: starts_with(x, 'PV1|'))[1], '|') AS pv1 FROM l WHERE starts_with(lines[1], 'MSH|')),
e AS (SELECT msg_seq, msh[9] AS kind, try_strptime(msh[7], '%Y%m%d%H%M%S') AS event_time, nullif(split_part(pid[4], '^', 1), '') AS patient_id,
             nullif(split_part(pv1[20], '^', 1), '') AS admission_id, nullif(pv1[4], '') AS department FROM s WHERE starts_with(msh[9], 'ADT'))
SELECT admission_id, arg_max(patient_id, (event_time, msg_seq)) FILTER (WHERE patient_id IS NOT NULL) AS patient_id,
       arg_max(department, (event_time, msg_seq)) FILTER (WHERE department IS NOT NULL) AS department,
       CASE arg_max(kind, (event_time, msg_seq)) FILTER (WHERE kind IN ('ADT^A01', 'ADT^A03')) WHEN 'ADT^A03' THEN 'discharged' ELSE 'admitted' END AS status,
       max(event_time) AS last_event_time, count(*) AS events
FROM e WHERE admission_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
"""
