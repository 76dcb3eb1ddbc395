import datetime as dt

from pyspark.sql import functions as F

from quarry import jobs
from quarry.plans import customers


def ranked_above(scores: list[float], outcomes: list[bool]) -> float:
    """How often one with the outcome scores above one without; ties count half."""
    yes, no = ([s for s, o in zip(scores, outcomes) if o is kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_scores_tell_who_orders_again(spark, data_root):
    rows = jobs.customer_repurchase_scores(spark, str(data_root / "sf0.01")).collect()
    outcomes = [r.reordered for r in rows]
    assert len({r.customer_key for r in rows}) == len(rows) > 1000
    by_score = ranked_above([r.repurchase_score for r in rows], outcomes)
    assert by_score >= ranked_above([r.total_orders for r in rows], outcomes) - 0.02
    assert abs(sum(r.repurchase_score for r in rows) - sum(outcomes)) / len(rows) <= 0.05


def test_later_lines_change_no_score(spark, data_root):
    fact = jobs.fact_sales(spark, str(data_root / "sf0.001"))
    past = fact.where(F.col("order_date") <= F.lit(customers.SCORE_CUTOFF))
    scores = [
        {r.customer_key: (r.total_orders, r.repurchase_score) for r in customers.customer_repurchase_scores(f.coalesce(1)).collect()}
        for f in (fact, past)
    ]
    assert scores[0] == scores[1] and 0 < min(s for _, s in scores[0].values()) and max(s for _, s in scores[0].values()) < 1


def test_without_history(spark):
    rows = [(1, "A", dt.date(2025, 6, 1), 10), (1, "B", dt.date(2025, 7, 1), None), (2, None, dt.date(2025, 6, 30), None)]
    rows += [(3, "C", dt.date(2025, 7, 1), 5), (None, "D", dt.date(2025, 1, 1), 5), (4, "E", None, 5)]
    fact = spark.createDataFrame(rows, "customer_key long, order_number string, order_date date, sales_amount int")
    found = sorted(tuple(r) for r in customers.customer_repurchase_scores(fact).collect())
    assert found == [(1, 1, 0.5, True), (2, 0, 0.5, False)]
    assert customers.customer_repurchase_scores(fact.where("false")).count() == 0


def made_up_history() -> list[tuple]:
    """Customers who ordered each spring, every other one in autumn as well."""
    days = [(c, dt.date(year, month, 1 + c)) for c in range(20) for year in range(2021, 2026) for month in ((4, 9) if c % 2 else (4,))]
    return [(c, f"SO{i}", day, 10 * c) for i, (c, day) in enumerate(days)]


def test_scores_send_no_model_to_tasks(spark, capsys):
    fact = spark.createDataFrame(made_up_history(), "customer_key long, order_number string, order_date date, sales_amount int")
    scores = customers.customer_repurchase_scores(fact)
    scores.explain()
    assert "UDF(" not in capsys.readouterr().out
    assert all((r.repurchase_score > 0.5) == r.reordered == bool(r.customer_key % 2) for r in scores.collect())


def test_lines_are_read_once_and_orders_over_several_days_count_once(spark):
    rows = made_up_history() + [(1, "A", dt.date(2025, 6, 1), 5), (1, "a ", dt.date(2025, 6, 2), 5), (1, None, dt.date(2025, 6, 3), 5)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    lines = spark.sparkContext.parallelize(rows, 2).map(counted)
    schema = "customer_key long, order_number string, order_date date, sales_amount int"
    scores = customers.customer_repurchase_scores(spark.createDataFrame(lines, schema)).collect()
    assert read.value == len(rows)
    assert {r.total_orders for r in scores if r.customer_key == 1} == {10}
