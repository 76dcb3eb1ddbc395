"""Layer creation and publishing in a warehouse folder."""

from quarry.plans import warehouse
from quarry.session import run_folder


def test_create_layers_keeps_data_unless_reset(spark):
    layout = warehouse.Layout(run_folder(spark, "layers-test"), {"bronze": "t_bronze", "silver": "t_silver", "gold": "t_gold"})
    layout_rows = warehouse.create_layers(spark, layout).collect()
    assert len(layout_rows) == 71
    assert {(r.layer, r.table_name) for r in layout_rows} == {
        (layer, t) for layer in ("bronze", "silver") for t in warehouse.TABLES
    }
    assert spark.table("t_bronze.erp_px_cat_g1v2").count() == 0
    # Made-up lookup rows for the test.
    rows = spark.createDataFrame([("XX_01", "Cat", "Sub", "Yes")], "id string, cat string, subcat string, maintenance string")
    assert warehouse.publish(rows, layout, "bronze", "erp_px_cat_g1v2", "20260101T000000") == 1
    warehouse.create_layers(spark, layout, reset=False)
    assert spark.table("t_bronze.erp_px_cat_g1v2").count() == 1
    warehouse.create_layers(spark, layout, reset=True)
    assert spark.table("t_bronze.erp_px_cat_g1v2").count() == 0
    assert warehouse.read_current(spark, layout, "bronze", "erp_px_cat_g1v2").count() == 0
    warehouse.create_layers(spark, layout, reset=True)
    assert warehouse.publish(rows, layout, "bronze", "erp_px_cat_g1v2", "20260101T000000-00001") == 1
    assert warehouse.read_current(spark, layout, "bronze", "erp_px_cat_g1v2").count() == 1


def test_publish_keeps_a_completed_version(spark):
    layout = warehouse.Layout(run_folder(spark, "publish-test"))
    first = spark.range(5).toDF("n")
    assert warehouse.publish(first, layout, "gold", "numbers", "20260101T000000", register=False) == 5
    # A rerun of the same version keeps what was completed.
    assert warehouse.publish(spark.range(7).toDF("n"), layout, "gold", "numbers", "20260101T000000", register=False) == 5
    assert warehouse.publish(spark.range(7).toDF("n"), layout, "gold", "numbers", "20260102T000000", register=False) == 7
    assert warehouse.read_current(spark, layout, "gold", "numbers").count() == 7
