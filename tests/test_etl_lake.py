import os

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_frame
from wardlake.plans import lake, marts


def test_bronze_round_trip(spark, sf0001, tmp_path):
    lk = str(tmp_path / "lake")
    out = {r.table_name: r.rows_landed for r in lake.bronze_landing(spark, sf0001, lake_dir=lk).collect()}
    src = spark.read.parquet(os.path.join(sf0001, "vital_signs.parquet"))
    assert out["vital_signs"] == src.count()
    back = spark.read.parquet(lake.bronze_path(lk, "hospital", "vital_signs")).drop(*lake.LANDING_COLUMNS)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert lake.list_bronze(spark, lk, "hospital", "vital_signs").agg(F.sum("rows")).collect()[0][0] == src.count()


def test_lake_refresh_gold_equals_mart(spark, sf0001, tmp_path):
    lk = str(tmp_path / "lake")
    steps = lake.lake_full_refresh(spark, sf0001, lake_dir=lk).collect()
    assert {s.step for s in steps} == {"bronze", "silver", "gold"}
    gold = spark.read.parquet(f"{lk}/gold/admission_summary/v=1")
    want = marts.gold_admission_summary(spark, sf0001)
    assert gold.exceptAll(want).count() == 0 and want.exceptAll(gold).count() == 0
    cat = lake.Catalog(spark, lk).current()
    assert cat.where("layer = 'silver'").count() == 7


def steps_of(report):
    return {(r.layer, r.table_name): (r.status, r.row_count) for r in report.collect()}


def test_incremental_refresh_builds_only_what_landed(spark, sf0001, tmp_path):
    store = str(tmp_path / "lake")
    first = lake.lake_incremental_refresh(spark, sf0001, lake_dir=store)
    assert_same_rows(first, duck_frame(sf0001, lake.LAKE_INCREMENTAL_REFRESH_SQL), ["layer", "table_name"])
    before = steps_of(first)
    idle = steps_of(lake.lake_incremental_refresh(spark, sf0001, [], lake_dir=store))
    assert idle == {k: ("skipped" if k[0] == "silver" else "built", n) for k, (_, n) in before.items() if k[0] != "bronze"}
    again = steps_of(lake.lake_incremental_refresh(spark, sf0001, ["diagnoses"], lake_dir=store, landing_date="2025-01-02"))
    assert {k for k, (status, _) in again.items() if status == "built" and k[0] != "gold"} == {("bronze", "diagnoses"), ("silver", "diagnoses")}
    versions = {r.table_name: r.version for r in lake.lake_status(spark, store).collect()}
    assert (versions["patients"], versions["diagnoses"], versions["department_stats"]) == (1, 2, 3)
    assert spark.read.text(f"{store}/_runs").count() == 3


def test_incremental_refresh_without_some_landings(spark, sf0001, tmp_path):
    found = steps_of(lake.lake_incremental_refresh(spark, sf0001, ["admissions"], lake_dir=str(tmp_path / "a")))
    assert set(found) == {("bronze", "admissions"), ("silver", "admissions"), ("gold", "admission_summary"), ("gold", "department_stats")}
    assert steps_of(lake.lake_incremental_refresh(spark, sf0001, [], lake_dir=str(tmp_path / "b"))) == {}


def test_merge_operators(spark):
    from wardlake.operators.merge import insert_new_only, split_counts, upsert
    target = spark.createDataFrame([("PT001", 10, "x"), ("PT002", 20, "y")], "id string, v int, keep string")
    batch = spark.createDataFrame([("PT001", 30), ("PT002", 40), ("PT003", 50)], "id string, v int")
    c = split_counts(target, batch, "id").collect()[0]
    assert (c.inserted, c.updated) == (1, 2)
    merged = {r.id: (r.v, r.keep) for r in upsert(target, batch, "id").collect()}
    assert merged == {"PT001": (30, "x"), "PT002": (40, "y"), "PT003": (50, None)}
    again = split_counts(upsert(target, batch, "id"), batch, "id").collect()[0]
    assert (again.inserted, again.updated) == (0, 3)
    added = insert_new_only(target.select("id", "v"), batch, "id")
    assert sorted(r.id for r in added.collect()) == ["PT001", "PT002", "PT003"]
    assert {r.id: r.v for r in added.collect()}["PT001"] == 10
