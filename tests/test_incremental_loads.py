import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import config
from quarry.plans import warehouse
from quarry.schemas import BRONZE, TABLES
from quarry.sources import delimited


@pytest.fixture
def only_bronze(spark, monkeypatch):
    """Leaves out silver and gold, which are built from bronze as in any load."""
    monkeypatch.setattr(warehouse, "load_silver", lambda *a: spark.createDataFrame([], "table_name string, rows_loaded long"))
    monkeypatch.setattr(warehouse, "_published_star", lambda *a: None)
    monkeypatch.setattr(warehouse, "build_gold", lambda *a: spark.createDataFrame([], "object_name string, row_count long"))


def reload_bronze(spark, folder, layout):
    """What a finished full refresh leaves in bronze."""
    run_id = warehouse.refresh_run_id(spark, layout, config.LOAD_TS)
    for table in TABLES:
        warehouse.publish(spark.read.parquet(f"{folder}/{table}.parquet"), layout, "bronze", table, run_id, register=False)
    warehouse.write_once(spark.createDataFrame([("bronze",)], "layer string"), layout.version_dir("ops", warehouse.REFRESHES, run_id))


def as_rows(frame):
    return collections.Counter(tuple(r) for r in frame.select(*[f.name for f in BRONZE["crm_sales_details"].fields]).collect())


def test_a_repaired_file_loads_under_the_same_run(spark, tmp_path):
    good = {t: ",".join(f.name for f in BRONZE[t].fields) + "\n" for t in TABLES}
    for table, (folder, name) in warehouse.SOURCE_FILES.items():
        path = tmp_path / "source" / folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(good[table] + ("one,field,too many\n" * 11 if table == "erp_loc_a101" else ""))
    layout = warehouse.Layout(str(tmp_path / "warehouse"), {"bronze": "repaired_bronze"})
    with pytest.raises(warehouse.LoadError):
        warehouse.load_bronze(spark, str(tmp_path / "source"), layout, "20260101T000000")
    folder, name = warehouse.SOURCE_FILES["erp_loc_a101"]
    (tmp_path / "source" / folder / name).write_text(good["erp_loc_a101"] + "AW-1,France\n")
    audit = warehouse.load_bronze(spark, str(tmp_path / "source"), layout, "20260101T000000")
    assert {r.table_name: r.rows_loaded for r in audit.collect()}["erp_loc_a101"] == 1


def test_a_date_alone_is_midnight(spark):
    value, ok = delimited.typed_field(F.col("t"), T.TimestampNTZType())
    rows = spark.createDataFrame([("2011-07-01",), ("2011-07-01 10:20:30",), ("2011-02-30",), ("",)], "t string")
    found = [tuple(r) for r in rows.select(value, ok).collect()]
    assert found[0] == (dt.datetime(2011, 7, 1), True) and found[1][0] == dt.datetime(2011, 7, 1, 10, 20, 30)
    assert not found[2][1] and found[3] == (None, True)
