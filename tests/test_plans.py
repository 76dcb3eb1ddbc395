"""Physical plans: no Python in the hot path, pruned and pushed-down scans."""

import pytest

from quarry import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["sales_by_day", "report_customers", "check_orphans", "ingest_landing_sales"])
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_sales_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.sales_by_day(spark, str(data_root / "sf0.001")))
    scans = [line for line in plan.splitlines() if "crm_sales_details" in line and "ReadSchema" in line]
    assert scans
    for scan in scans:
        read = scan.split("ReadSchema:", 1)[1]
        assert "sls_ship_dt" not in read and "sls_due_dt" not in read


def test_fact_filter_reaches_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    fact = jobs.fact_sales(spark, str(data_root / "sf0.001"))
    plan = _plan(fact.filter(F.col("customer_key").isNotNull() & (F.col("quantity") > 1)))
    assert "PushedFilters: [IsNotNull(sls_quantity)" in plan or "GreaterThan(sls_quantity" in plan


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "fact_sales", "report_products", "silver_crm_prd_info"])
def test_no_single_task_exchange(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    assert "SinglePartition" not in _plan(df)
