"""Reading the six source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.schemas import BRONZE, TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread_narrow_scan(df: DataFrame, by: list[str]) -> DataFrame:
    """Spread a scan over the cluster when the files give it too few tasks.

    A file with one large row group is read by one task, and every narrow
    step after it runs in that task too.  When a scan yields fewer than half
    as many partitions as the cluster has cores, it is redistributed by a
    hash of ``by``: deterministic on retry and without a sort.  ``by`` should
    be columns every reader needs anyway (so pruning is not defeated) whose
    values each hold few rows.  Scans of many files or row groups are left
    alone, so at scale this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 < cores:
        return df.repartition(cores, *by)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, ``<folder>/<name>.parquet``, projected to its typed columns when known."""
    df = spark.read.parquet(table_path(folder, name))
    schema = BRONZE.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


# Columns to spread each large table by: an order has one to four lines, a
# landing line is identified by its file and line number.
SPREAD_BY = {"crm_sales_details": ["sls_ord_num"], "landing_lines": ["file_name", "line_no"]}


def read_large_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """As :func:`read_table`, spread over the cores when the files allow only a few tasks."""
    return spread_narrow_scan(read_table(spark, folder, name), SPREAD_BY[name])


def read_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six CRM and ERP tables of a folder, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in TABLES}
