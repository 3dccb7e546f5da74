import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from wardlake.sources import files


def _title(c):
    special = {"id": "ID", "bmi": "BMI", "icd": "ICD", "icu": "ICU", "of": "of"}
    return "_".join(special.get(w, w.capitalize()) for w in c.split("_"))


def test_csv_table_round_trip(spark, sf0001, tmp_path):
    src = pd.read_parquet(os.path.join(sf0001, "admissions.parquet"))
    csv_dir = str(tmp_path)
    out = src.rename(columns={c: _title(c) for c in src.columns})
    out.loc[0, "Length_of_Stay"] = "n/a"
    out.to_csv(os.path.join(csv_dir, "admissions.csv"), index=False)
    df = files.read_csv_table(spark, csv_dir, "admissions")
    assert df.columns[:3] == ["admission_id", "patient_id", "admission_date"]
    assert df.count() == len(src)
    assert dict(df.dtypes)["length_of_stay"] == "int"
    assert df.where(F.col("length_of_stay").isNull()).count() >= 1
    with pytest.raises(ValueError):
        files.read_csv_table(spark, csv_dir, "unknown_table")
    assert set(files.load_available(spark, csv_dir, fmt="csv")) == {"admissions"}
