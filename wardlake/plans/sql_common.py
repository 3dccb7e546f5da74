"""SQL fragments shared by the reference SQL of the jobs.

The reference SQL states in plain SQL what a job returns; the tests run it in
an embedded engine over the same Parquet tables and compare the rows.
"""

# Current admission records: per admission_id the landing with the greatest
# (landed_at, batch_id, line_no).
CURRENT_ADMISSIONS_CTE = """
cur AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id
                             ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1
)"""


def parsed_date(col: str) -> str:
    """Text date parsed as 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd', else null."""
    return (f"coalesce(try_strptime({col}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({col}, '%Y-%m-%d'))")
