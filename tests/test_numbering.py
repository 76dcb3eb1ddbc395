"""Dense global numbering against a single-partition row_number."""

import collections

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.dedup import latest_per_key
from quarry.operators.numbering import number_rows


def test_number_rows_is_dense_and_ordered(spark):
    # Many repeated keys and NULLs, including one key holding a third of all rows.
    rows = [((i % 7) if i % 3 else 1, None if i % 11 == 0 else f"v{i % 5}") for i in range(300)]
    df = spark.createDataFrame(rows, "k int, v string")
    numbered = number_rows(df, ["k"], "n", partitions=5).collect()
    assert sorted(r.n for r in numbered) == list(range(1, 301))
    expected = df.select("k", "v", F.row_number().over(Window.orderBy(
        F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first())).alias("n"))
    assert collections.Counter(map(tuple, numbered)) == collections.Counter(map(tuple, expected.collect()))


def test_number_rows_does_not_depend_on_partitions(spark):
    df = spark.range(0, 200).select((F.col("id") % 13).alias("a"), (F.col("id") * 7 % 31).alias("b"))
    one = sorted(number_rows(df, ["a"], "n", partitions=1).collect())
    many = sorted(number_rows(df.repartition(9), ["a"], "n", partitions=6).collect())
    assert one == many


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert number_rows(df, ["a"], "n").collect() == []


def test_latest_per_key_matches_window(spark):
    rows = [(k, d, f"p{j}") for k in range(4) for j, d in enumerate([None, 3, 1, 3])] + [(9, None, "only")]
    df = spark.createDataFrame(rows, "k int, d int, p string")
    got = collections.Counter(map(tuple, latest_per_key(df, ["k"], "d").collect()))
    w = Window.partitionBy("k").orderBy(F.col("d").desc_nulls_last(), F.col("p").desc_nulls_last())
    expected = collections.Counter(map(tuple, df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn").collect()))
    assert got == expected


def test_next_within_key_matches_lead(spark):
    from quarry.operators.sequence import next_within_key

    # One key holds a third of the rows; NULL keys and NULL order values included.
    rows = [("hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 6}"), None if i % 13 == 0 else i % 40, i)
            for i in range(240)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    order = [F.col("t").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = next_within_key(df, F.col("k"), order, F.col("id") * 10, "nxt", partitions=7)
    w = Window.partitionBy("k").orderBy(*order)
    expected = df.select("*", F.lead(F.col("id") * 10).over(w).alias("nxt"))
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, expected.collect()))


def test_salted_join_equals_plain_join(spark):
    from quarry.operators.joins import hot_keys, salted_left_join

    # One customer holds a third of the lines; some lines match nothing or have no key.
    lines = [(i, 7 if i % 3 == 0 else (None if i % 29 == 0 else i % 50)) for i in range(3000)]
    big = spark.createDataFrame(lines, "line long, cust long")
    small = spark.createDataFrame([(c, c * 100 + j) for c in range(40) for j in range(2 if c == 7 else 1)],
                                  "cust long, ckey long")
    hot = hot_keys(big, "cust", min_share=0.05, fraction=0.5)
    assert 7 in hot
    got = salted_left_join(big, small, "cust", hot, salts=8)
    expected = big.join(small, "cust", "left")
    assert collections.Counter(map(tuple, got.select("line", "cust", "ckey").collect())) == collections.Counter(
        map(tuple, expected.select("line", "cust", "ckey").collect()))
