import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck_frame
from wardlake.sources.tables import HEALTH_MESSAGES_SCHEMA
from wardlake.streaming import ward


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_board_matches_sql(spark, folder):
    data = os.path.join(data_root(), folder)
    assert_same_rows(ward.live_ward_board(spark, data), duck_frame(data, ward.LIVE_WARD_BOARD_SQL), ["admission_id"])


def test_late_and_repeated_messages_and_replays(spark, tmp_path):
    # Made-up messages for the test: the discharge arrives first, the admission late and twice.
    def message(seq, name, hour, kind, patient, ward_name):
        body = f"MSH|^~\\&|S|F|R|F|202401011{hour}0000||ADT^{kind}|{name}|P|2.5\rPID|1||{patient}\rPV1|1|I|{ward_name}" + "|" * 16 + "AD1"
        return seq, name, dt.datetime(2024, 1, 2), "hl7", body

    rows = [message(1, "M1", 5, "A03", "", "ICU"), message(2, "M2", 1, "A01", "PT1", "Surgery"),
            message(3, "M2", 1, "A01", "PT1", "Surgery"), message(4, "M3", 6, "A08", "", "")]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")

    def arrive(row):
        spark.createDataFrame([row], HEALTH_MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{source}/health_messages.parquet")
        return [tuple(r) for r in ward.live_ward_board(spark, source, out).collect()]

    assert arrive(rows[0]) == [("AD1", None, "ICU", "discharged", dt.datetime(2024, 1, 1, 15), 1)]
    assert arrive(rows[1]) == arrive(rows[2]) == [("AD1", "PT1", "ICU", "discharged", dt.datetime(2024, 1, 1, 15), 2)]
    last = arrive(rows[3])
    assert last == [("AD1", "PT1", "ICU", "discharged", dt.datetime(2024, 1, 1, 16), 3)]
    ward.WardBoard(spark, out)(spark.createDataFrame([rows[3]], HEALTH_MESSAGES_SCHEMA), 3)
    assert [tuple(r) for r in ward.live_ward_board(spark, source, out).collect()] == last
