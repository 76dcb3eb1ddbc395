"""The command line lists the jobs and writes a job's result."""

from quarry import __main__ as cli
from quarry import jobs
from quarry.session import run_folder


def test_every_listed_job_is_callable():
    names = cli.job_names()
    assert "report_customers" in names and "quality_suite" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_run_writes_the_result(spark, data_root):
    out = run_folder(spark, "cli-test") + "/sales_by_year"
    cli.main(["run", "sales_by_year", str(data_root / "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == jobs.sales_by_year(spark, str(data_root / "sf0.001")).count()
