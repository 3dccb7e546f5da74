"""Returns, bed occupancy and the research release against reference SQL."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_frame
from wardlake.plans import stays


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [(stays.thirty_day_readmissions, stays.THIRTY_DAY_READMISSIONS_SQL, ["admission_id"]),
                                         (stays.department_bed_occupancy, stays.DEPARTMENT_BED_OCCUPANCY_SQL, ["department", "day"])])
def test_matches_reference_sql(spark, sf001, folder, job, sql, key):
    data = sf001.replace("sf0.01", folder)
    assert_same_rows(job(spark, data), duck_frame(data, sql), key)


def test_a_period_changes_no_day(spark, sf001):
    whole = stays.department_bed_occupancy(spark, sf001)
    part = stays.department_bed_occupancy(spark, sf001, "2023-11-05", "2023-11-20")
    expected = whole.where(F.col("day").between("2023-11-05", "2023-11-20"))
    assert part.exceptAll(expected).count() == expected.exceptAll(part).count() == 0 < part.count()
