"""The monthly report counts orders and customers of every level without copying lines for each."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import joins


def _tables(spark):
    day = [dt.date(2024, 1, 5), dt.date(2024, 1, 20), dt.date(2025, 1, 3)]
    lines = [
        ("SO1", 1, 1, day[0], 10, 1), ("SO1 ", 2, 1, day[1], 20, 2), ("so1", 2, 2, day[1], 5, 1), ("SO2", None, 3, day[1], 7, 1),
        (None, 1, None, day[0], 1, 1), ("SO3", 1, 1, day[2], None, 1), ("SO4", 1, 1, None, 9, 1), (None, None, None, day[2], 2, None),
    ]
    fact = spark.createDataFrame(
        lines, "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int"
    )
    customers = spark.createDataFrame([(1, "France"), (2, "Canada"), (3, None)], "customer_key long, country string")
    products = spark.createDataFrame([(1, "Ropes"), (2, "Tents")], "product_key long, category string")
    return fact, customers, products


def test_coded_attribute_equals_a_join(spark):
    rows = [(k, None if k % 5 == 0 else f"C{k % 7}") for k in range(1, 3001)]
    dimension = spark.createDataFrame(rows, "customer_key long, country string")
    lines = spark.range(0, 3100).select(F.when(F.col("id") % 50 != 3, F.col("id")).alias("customer_key"), "id")
    coded = joins.with_coded_attribute(lines, dimension, "customer_key", "country")
    expected = lines.join(dimension, "customer_key", "left").select("customer_key", "id", "country")
    assert coded.exceptAll(expected).count() == expected.exceptAll(coded).count() == 0
    assert joins.with_coded_attribute(lines, dimension.withColumn("country", F.col("customer_key").cast("string")), "customer_key", "country") is None
