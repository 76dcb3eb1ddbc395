"""Every load is recorded once in the load audit, failures included."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import silver, warehouse
from quarry.schemas import BRONZE, TABLES


def _raise(*_, **__):
    raise ValueError("made up for the test")


def _statuses(spark, layout):
    rows = spark.read.parquet(layout.table_dir("ops", "load_audit")).collect()
    return sorted((r.table_name, r.status) for r in rows)


@pytest.fixture
def bronze(spark):
    return {t: spark.createDataFrame([], BRONZE[t]) for t in TABLES}


def test_a_failing_silver_table_is_recorded(spark, tmp_path, monkeypatch, bronze):
    layout = warehouse.Layout(str(tmp_path), {"silver": "audited_silver"})
    with monkeypatch.context() as patched:
        patched.setattr(silver, "silver_crm_prd_info", _raise)
        with pytest.raises(warehouse.LoadError):
            warehouse.load_silver(spark, bronze, layout, "20260101T000000")
    first = [(t, "failed" if t == "crm_prd_info" else "ok") for t in TABLES]
    assert _statuses(spark, layout) == sorted(first)
    for _ in range(2):
        warehouse.load_silver(spark, bronze, layout, "20260101T000000")
        assert _statuses(spark, layout) == sorted([*first, ("crm_prd_info", "ok")])


def test_checks_are_recorded_once_a_run(spark, tmp_path):
    layout = warehouse.Layout(str(tmp_path))
    counts = spark.createDataFrame([("a", 1), ("b", 0)], "check_name string, violations long")
    for run in ("1", "1", "2"):
        warehouse.record_checks(counts, layout, run)
    history = spark.read.parquet(layout.table_dir("ops", "check_history"))
    assert history.count() == 4 and history.where(F.col("ran_at").isNull()).count() == 0


def test_a_refresh_after_a_finished_one_has_its_own_version(spark, tmp_path):
    layout = warehouse.Layout(str(tmp_path))
    first = warehouse.refresh_run_id(spark, layout, warehouse.LOAD_TS)
    assert warehouse.refresh_run_id(spark, layout, warehouse.LOAD_TS) == first
    warehouse.write_once(spark.range(1), layout.version_dir("ops", warehouse.REFRESHES, first))
    second = warehouse.refresh_run_id(spark, layout, warehouse.LOAD_TS)
    warehouse.publish(spark.range(1), layout, "bronze", "crm_sales_details", second, register=False)
    assert first < second < warehouse.incremental_run_id(spark, layout, warehouse.LOAD_TS)
