"""Loading the warehouse layers: layout, bronze from CSV, silver, gold, refreshes.

Storage convention.  Every table lives in ``<root>/<layer>/<table>/`` as
versions ``run=<run id>/``.  Each attempt to write a version goes to its own
folder ``attempt=<uuid>/``, written by one Spark job; Spark's committer
writes ``_SUCCESS`` only after all of its files are in place.  A version is
complete once one attempt has that marker, and readers use the first such
attempt, so a stopped run leaves at most an unmarked attempt that readers
ignore.  Nothing is ever deleted or overwritten.  Run ids derive from the
run's parameters, so rerunning the same load targets the same versions,
skips the ones already complete, and never duplicates rows.  Each layer is
also a catalog namespace whose tables point at their current versions.

Load audits, check histories and set-aside lines are appended as tables of
the ``ops`` layer.
"""

from __future__ import annotations

import datetime as dt
import functools
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.config import AS_OF, LOAD_TS, MAX_BAD_LINES, MAX_REJECTED_ROWS
from quarry.plans import landing, quality, reports
from quarry.plans.star import Star
from quarry.schemas import BRONZE, SILVER, TABLES
from quarry.sources.delimited import with_parsed_fields
from quarry.sources.files import children as _children
from quarry.sources.files import exists as _exists
from quarry.sources.lines import read_lines

LAYERS = ("bronze", "silver", "gold")
GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales", "report_customers", "report_products")

# Source files of each bronze table, as (folder, file name); names match without regard to case.
SOURCE_FILES = {
    "crm_cust_info": ("source_crm", "cust_info.csv"),
    "crm_prd_info": ("source_crm", "prd_info.csv"),
    "crm_sales_details": ("source_crm", "sales_details.csv"),
    "erp_loc_a101": ("source_erp", "LOC_A101.csv"),
    "erp_cust_az12": ("source_erp", "CUST_AZ12.csv"),
    "erp_px_cat_g1v2": ("source_erp", "PX_CAT_G1V2.csv"),
}

LOAD_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


class LoadError(RuntimeError):
    """A table load failed; the audit rows say which and why."""


def run_id_for(load_ts: dt.datetime) -> str:
    """The version name of a run: its load timestamp, sortable as text."""
    return load_ts.strftime("%Y%m%dT%H%M%S")


@dataclass(frozen=True)
class Layout:
    """Where a warehouse lives: a root folder on shared storage and catalog namespaces."""

    root: str
    namespaces: Mapping[str, str] | None = None

    def namespace(self, layer: str) -> str:
        return (self.namespaces or {}).get(layer, layer)

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def version_dir(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.table_dir(layer, table)}/run={run_id}"


# -- files -------------------------------------------------------------------


def completed_attempt(spark: SparkSession, slot: str) -> str | None:
    """The first attempt folder under ``slot`` that Spark's committer finished, or None."""
    names = sorted(n for n in _children(spark, slot) if n.startswith("attempt="))
    for name in names:
        if _exists(spark, f"{slot}/{name}/_SUCCESS"):
            return f"{slot}/{name}"
    return None


def is_complete(spark: SparkSession, slot: str) -> bool:
    return completed_attempt(spark, slot) is not None


def write_once(df: DataFrame, slot: str) -> tuple[str, int]:
    """Write ``df`` into a new attempt folder of ``slot`` unless an attempt is complete.

    Returns the completed attempt's folder and its row count.
    """
    spark = df.sparkSession
    done = completed_attempt(spark, slot)
    if done is not None:
        return done, spark.read.parquet(done).count()
    observed = Observation(f"rows_{uuid.uuid4().hex}")
    attempt = f"{slot}/attempt={uuid.uuid4().hex}"
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(attempt)
    return completed_attempt(spark, slot) or attempt, int(observed.get["rows"])


def completed_slots(spark: SparkSession, base: str, prefix: str) -> list[tuple[str, str]]:
    """``(slot name, completed attempt folder)`` for every complete slot under ``base``, by name."""
    out = []
    for name in sorted(n for n in _children(spark, base) if n.startswith(prefix)):
        done = completed_attempt(spark, f"{base}/{name}")
        if done is not None:
            out.append((name, done))
    return out


def current_version(spark: SparkSession, layout: Layout, layer: str, table: str) -> str | None:
    """Folder of the newest complete version of a table, or None."""
    slots = completed_slots(spark, layout.table_dir(layer, table), "run=")
    return slots[-1][1] if slots else None


def read_current(spark: SparkSession, layout: Layout, layer: str, table: str) -> DataFrame:
    path = current_version(spark, layout, layer, table)
    if path is None:
        raise LoadError(f"{layer}.{table} has no complete version under {layout.root}")
    return spark.read.parquet(path)


def find_source_file(spark: SparkSession, source_dir: str, folder: str, name: str) -> str:
    """Path of a source file, matching its folder and file name without regard to case."""
    base = source_dir.rstrip("/")
    folders = {n.lower(): n for n in _children(spark, base)}
    if folder.lower() not in folders:
        raise LoadError(f"no folder {folder} in {source_dir}")
    files = {n.lower(): n for n in _children(spark, f"{base}/{folders[folder.lower()]}")}
    if name.lower() not in files:
        raise LoadError(f"no file {name} in {base}/{folders[folder.lower()]}")
    return f"{base}/{folders[folder.lower()]}/{files[name.lower()]}"


# -- publishing --------------------------------------------------------------


def publish(
    df: DataFrame, layout: Layout, layer: str, table: str, run_id: str, register: bool = True
) -> int:
    """Write ``df`` as version ``run_id`` of a table and make it current; returns its rows.

    A version already complete from an earlier attempt of the same run is
    kept as it is.
    """
    spark = df.sparkSession
    target, rows = write_once(df, layout.version_dir(layer, table, run_id))
    if register:
        _point_catalog(spark, layout, layer, table, target)
    return rows


def _point_catalog(spark: SparkSession, layout: Layout, layer: str, table: str, path: str) -> None:
    name = f"{layout.namespace(layer)}.{table}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layout.namespace(layer)}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def append_new(df: DataFrame, layout: Layout, table: str, keys: list[str], final: Column | None = None) -> None:
    """Append the rows whose keys an operations table lacks, so that a run taken up again is recorded once.

    Only recorded rows that meet ``final`` keep a new one out.
    """
    path = layout.table_dir("ops", table)
    if _exists(df.sparkSession, path):
        recorded = df.sparkSession.read.schema(df.schema).parquet(path)
        recorded = recorded if final is None else recorded.where(final)
        df = df.join(recorded.select(*keys).distinct(), keys, "left_anti").select(df.columns)
    df.write.mode("append").parquet(path)


# Ends the name of the empty version that a reset puts behind another.
EMPTIED = "+empty"

# -- layers --------------------------------------------------------------------


def layer_schemas(bronze: Mapping[str, T.StructType] | None = None) -> dict[tuple[str, str], T.StructType]:
    """Schemas of the twelve bronze and silver tables."""
    bronze = dict(BRONZE if bronze is None else bronze)
    out = {("bronze", t): bronze[t] for t in TABLES}
    out.update({("silver", t): SILVER[t] for t in TABLES})
    return out


def create_layers(
    spark: SparkSession,
    layout: Layout,
    reset: bool = False,
    bronze: Mapping[str, T.StructType] | None = None,
) -> DataFrame:
    """Create the three namespaces and twelve empty typed tables; returns the column layout.

    Existing tables are dropped and recreated only when ``reset`` is set;
    otherwise they, and their data, are left untouched.  A reset publishes an
    empty version behind the current one, so the older files stay where they are.
    """
    schemas = layer_schemas(bronze)
    for layer in LAYERS:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layout.namespace(layer)}")
    for (layer, table), schema in schemas.items():
        name = f"{layout.namespace(layer)}.{table}"
        if reset and spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {name}")
        if not spark.catalog.tableExists(name):
            existing = current_version(spark, layout, layer, table)
            if existing is None or reset:
                # "+" sorts behind the version it follows and before all later ones.
                run_id = "00000000T000000" if existing is None else f"{_run_of(existing).removesuffix(EMPTIED)}{EMPTIED}"
                empty, _ = write_once(spark.createDataFrame([], schema), layout.version_dir(layer, table, run_id))
                _point_catalog(spark, layout, layer, table, empty)
            else:
                _point_catalog(spark, layout, layer, table, existing)
    rows = []
    for (layer, table), schema in schemas.items():
        actual = spark.table(f"{layout.namespace(layer)}.{table}").schema
        for i, field in enumerate(actual.fields, start=1):
            rows.append((layer, table, field.name, i, field.dataType.simpleString().upper()))
    return spark.createDataFrame(
        rows, "layer string, table_name string, column_name string, ordinal int, data_type string"
    )


# -- bronze --------------------------------------------------------------------


def read_source_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """A headed comma-separated file bound by position: ``(rows, set_aside)``.

    ``set_aside`` holds the lines that did not parse, with file path, line
    number, text and reason.  No field is trimmed; an empty field is NULL.
    """
    parsed = with_parsed_fields(read_lines(spark, path).filter(F.col("line_no") > 1), F.col("line"), schema)
    good = parsed.filter(F.col("reason").isNull()).select(*[f.name for f in schema.fields])
    bad = parsed.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return good, bad


def read_row_range(
    spark: SparkSession, path: str, schema: T.StructType, first_line: int, last_line: int
) -> DataFrame:
    """Lines ``first_line`` to ``last_line`` of a file in file order, typed by position."""
    lines = read_lines(spark, path).filter(F.col("line_no").between(first_line, last_line))
    return with_parsed_fields(lines, F.col("line"), schema).select("line_no", *[f.name for f in schema.fields])


def _load_tables(
    spark: SparkSession, layout: Layout, run_id: str, layer: str, tables: Sequence[str],
    load: Callable[[str], tuple[int, int | None]],
) -> DataFrame:
    """Run ``load`` for every table as concurrent Spark jobs; returns their audit rows in table order.

    The tables are independent, so their jobs share the cluster instead of
    queueing behind each other.  A failure does not keep the other tables from
    loading.  It is recorded in the load audit, as every load is, and then raised.
    """

    def timed(table: str) -> tuple:
        started = time.perf_counter()
        try:
            rows, rejected = load(table)
            return (run_id, layer, table, rows, rejected, "ok", time.perf_counter() - started, None), None
        except Exception as err:  # recorded in the audit, then raised by the caller
            return (run_id, layer, table, 0, None, "failed", time.perf_counter() - started, str(err)), err

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        results = list(pool.map(timed, tables))
    audit = spark.createDataFrame([row for row, _ in results], LOAD_AUDIT_SCHEMA)
    append_new(audit, layout, "load_audit", ["run_id", "layer", "table_name", "status"], F.col("status") == "ok")
    failures = [err for _, err in results if err is not None]
    if failures:
        raise LoadError(f"{layer} load failed for {len(failures)} table(s)") from failures[0]
    return audit


def load_bronze(
    spark: SparkSession,
    source_dir: str,
    layout: Layout,
    run_id: str,
    max_rejected: int = MAX_REJECTED_ROWS,
    schemas: Mapping[str, T.StructType] | None = None,
) -> DataFrame:
    """Full reload of the six bronze tables from the source CSV files, CRM first.

    Unparsable lines are set aside with file and line number.  A table with
    more than ``max_rejected`` of them fails: its previous version stays
    current, the failure is recorded in the audit and raised after the
    audit is written.
    """
    schemas = dict(BRONZE if schemas is None else schemas)

    def load(table: str) -> tuple[int, int]:
        done = completed_attempt(spark, layout.version_dir("bronze", table, run_id))
        rejections = layout.table_dir("ops", f"rejected_{table}")
        tries = completed_slots(spark, rejections, f"run={run_id}")
        if done is not None:
            rejected = spark.read.parquet(tries[-1][1]).count() if tries else 0
            return publish(spark.read.parquet(done), layout, "bronze", table, run_id), rejected
        folder, name = SOURCE_FILES[table]
        path = find_source_file(spark, source_dir, folder, name)
        good, bad = read_source_csv(spark, path, schemas[table])
        # A load that failed before is parsed anew, as its file may have been repaired.
        _, rejected = write_once(bad, f"{rejections}/run={run_id}-{len(tries) + 1:05d}")
        if rejected > max_rejected:
            raise LoadError(f"{table}: {rejected} unparsable lines, more than {max_rejected}")
        return publish(good, layout, "bronze", table, run_id), rejected

    return _load_tables(spark, layout, run_id, "bronze", TABLES, load).select(
        "layer", "table_name", "rows_loaded", "rows_rejected", "status", "seconds"
    )


# -- silver and gold -----------------------------------------------------------


def load_silver(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    layout: Layout,
    run_id: str,
    as_of: dt.date = AS_OF,
    load_ts: dt.datetime = LOAD_TS,
) -> DataFrame:
    """Full reload of the six silver tables from bronze, with one load timestamp."""
    silver = Star(bronze, as_of, load_ts).silver

    def load(table: str) -> tuple[int, None]:
        return publish(silver[table], layout, "silver", table, run_id), None

    audit = _load_tables(spark, layout, run_id, "silver", TABLES, load)
    return audit.select("layer", "table_name", "rows_loaded", "status", "seconds")


def _published_star(spark: SparkSession, layout: Layout, as_of: dt.date, load_ts: dt.datetime) -> Star:
    bronze = {t: read_current(spark, layout, "bronze", t) for t in TABLES}
    star = Star(bronze, as_of, load_ts)
    star.silver = {t: read_current(spark, layout, "silver", t) for t in TABLES}
    return star


def build_gold(star: Star, layout: Layout, run_id: str) -> DataFrame:
    """Publish both dimensions, the fact and both reports; returns object names and row counts.

    Each dimension is built once and all other objects use it, so they share
    one set of surrogate keys.  The reports read the fact as written, so the
    lines are joined to the dimensions once, not again for each report.
    """
    spark = star.bronze["crm_sales_details"].sparkSession

    def written_fact() -> DataFrame:
        return spark.read.parquet(write_once(star.fact_sales, layout.version_dir("gold", "fact_sales", run_id))[0])

    build = {
        "dim_customers": lambda: star.dim_customers,
        "dim_products": lambda: star.dim_products,
        "fact_sales": written_fact,
        "report_customers": lambda: reports.report_customers(
            written_fact(), star.dim_customers, star.as_of, star.customers_fit_broadcast
        ),
        "report_products": lambda: reports.report_products(
            written_fact(), star.dim_products, star.as_of, star.products_fit_broadcast
        ),
    }

    building = Lock()

    def load(name: str) -> tuple[int, None]:
        with building:  # the objects share parts that are to be built once; the writes run side by side
            made = build[name]()
        return publish(made, layout, "gold", name, run_id), None

    audit = _load_tables(spark, layout, run_id, "gold", GOLD_OBJECTS, load)
    return audit.select(F.col("table_name").alias("object_name"), F.col("rows_loaded").alias("row_count"))


def publish_gold(df: DataFrame, layout: Layout, table: str, run_id: str) -> DataFrame:
    """Publish a further table of the gold layer in place of its earlier version; returns it as published."""
    publish(df, layout, "gold", table, run_id)
    return read_current(df.sparkSession, layout, "gold", table)


def record_checks(counts: DataFrame, layout: Layout, run_id: str) -> None:
    """Append violation counts with the current time to the check history, once per run and check."""
    stamped = counts.select(F.lit(run_id).alias("run_id"), F.localtimestamp().alias("ran_at"), "*")
    append_new(stamped, layout, "check_history", ["run_id", "check_name"])


def _layer_counts(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    layout: Layout,
    as_of: dt.date = AS_OF,
    load_ts: dt.datetime = LOAD_TS,
) -> DataFrame:
    """Source files to reports: layers, bronze, silver, silver checks, gold, gold checks.

    Restartable: a stopped run started again skips the versions it already
    completed and writes the rest.  After a finished run the next one reads
    the source files anew, whatever its ``load_ts``.
    """
    run_id = refresh_run_id(spark, layout, load_ts)
    create_layers(spark, layout, reset=False)
    bronze_audit = load_bronze(spark, source_dir, layout, run_id)
    bronze = {t: read_current(spark, layout, "bronze", t) for t in TABLES}
    silver_audit = load_silver(spark, bronze, layout, run_id, as_of, load_ts)
    star = _published_star(spark, layout, as_of, load_ts)
    silver_counts = quality.violation_counts(
        quality.silver_check_counts(star.bronze, star.silver, as_of), quality.silver_check_names()
    )
    record_checks(silver_counts, layout, run_id)
    gold_counts = build_gold(star, layout, run_id)
    gold_star = _gold_view(spark, layout)
    checks = quality.gold_check_counts(gold_star["fact_sales"], gold_star["dim_customers"], gold_star["dim_products"])
    record_checks(quality.violation_counts(checks, quality.gold_check_names()), layout, run_id)
    rows = [("bronze", r.table_name, r.rows_loaded) for r in bronze_audit.collect()]
    rows += [("silver", r.table_name, r.rows_loaded) for r in silver_audit.collect()]
    rows += [("gold", r.object_name, r.row_count) for r in gold_counts.collect()]
    counts = _layer_counts(spark, rows)
    # Written last: its presence ends the run.
    write_once(counts, layout.version_dir("ops", REFRESHES, run_id))
    return counts


def _gold_view(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {name: read_current(spark, layout, "gold", name) for name in GOLD_OBJECTS}


# The bronze table that each source of landing files adds to.
LANDING_TABLES = {"sales_details": "crm_sales_details", "cust_info": "crm_cust_info"}
# Landing files taken back after they were loaded.
WITHDRAWN = "withdrawn_files"
# Finished rebuilds without such a file.
WITHDRAWALS = "withdrawals"

# The counts of every finished full refresh.
REFRESHES = "refreshes"


def landed_files(spark: SparkSession, layout: Layout) -> DataFrame | None:
    """File names of landing deliveries that bronze holds already, or that were withdrawn; None without any.

    A reloaded bronze table does not hold what was landed before it, so those
    files are taken in again.
    """
    audits = completed_slots(spark, layout.table_dir("ops", "landing_audit"), "run=")
    found = []
    for source, table in LANDING_TABLES.items():
        base = current_version(spark, layout, "bronze", table)
        paths = [path for name, path in audits if base is None or name.split("=", 1)[1] > _run_of(base)]
        if paths:
            found.append(spark.read.parquet(*paths).where(F.col("source") == source).select("file_name"))
    if withdrawn := withdrawn_files(spark, layout):
        found.append(spark.createDataFrame([(name,) for name in withdrawn], "file_name string"))
    return functools.reduce(DataFrame.unionByName, found).distinct() if found else None


def withdrawn_files(spark: SparkSession, layout: Layout) -> list[str]:
    """Names of withdrawn landing files: one row per decision of an operator."""
    paths = [path for _, path in completed_slots(spark, layout.table_dir("ops", WITHDRAWN), "file=")]
    return [r.file_name for r in spark.read.parquet(*paths).collect()] if paths else []


# Append-only logs of ingested landing rows, applied to bronze when it is read.
SALES_UPDATES = "crm_sales_details_updates"
CUSTOMER_UPDATES = "crm_cust_info_updates"


def _run_of(version: str) -> str:
    return next(part for part in reversed(version.split("/")) if part.startswith("run=")).split("=", 1)[1]


def _log_after(spark: SparkSession, layout: Layout, log: str, after_run: str) -> DataFrame | None:
    """Rows of an update log written by runs later than ``after_run``, but for withdrawn files; None without any."""
    slots = completed_slots(spark, layout.table_dir("bronze", log), "run=")
    paths = [path for name, path in slots if name.split("=", 1)[1] > after_run]
    if not paths:
        return None
    rows, withdrawn = spark.read.parquet(*paths), withdrawn_files(spark, layout)
    return rows.where(~F.col("file_name").isin(withdrawn)) if withdrawn else rows


def merged_bronze(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Current bronze tables with the landing update logs applied on read.

    Only log entries of runs later than a table's base version apply, so a
    full reload from new extracts starts clean.
    """
    bronze = {t: read_current(spark, layout, "bronze", t) for t in TABLES}
    sales_base = _run_of(current_version(spark, layout, "bronze", "crm_sales_details"))
    sales_log = _log_after(spark, layout, SALES_UPDATES, sales_base)
    if sales_log is not None:
        bronze["crm_sales_details"] = landing.apply_sales_updates(bronze["crm_sales_details"], sales_log)
    customers_base = _run_of(current_version(spark, layout, "bronze", "crm_cust_info"))
    customer_log = _log_after(spark, layout, CUSTOMER_UPDATES, customers_base)
    if customer_log is not None:
        columns = [f.name for f in BRONZE["crm_cust_info"].fields]
        bronze["crm_cust_info"] = bronze["crm_cust_info"].select(*columns).unionByName(customer_log.select(*columns))
    return bronze


def _next_run_id(runs: list[str], load_ts: dt.datetime) -> str:
    """A version name that sorts behind ``runs``: the latest load timestamp among them, then a running number."""
    parts = [re.match(r"(\w+)(?:-(\d+))?", run).groups() for run in runs]
    stamp = max([run_id_for(load_ts), *(stamp for stamp, _ in parts)])
    return f"{stamp}-{max((int(number or 0) for _, number in parts), default=0) + 1:05d}"


def _finished_runs(spark: SparkSession, layout: Layout) -> list[str]:
    slots = [s for log in ("landing_audit", REFRESHES, WITHDRAWALS) for s in completed_slots(spark, layout.table_dir("ops", log), "run=")]
    return [name.split("=", 1)[1] for name, _ in slots]


def refresh_run_id(spark: SparkSession, layout: Layout, load_ts: dt.datetime) -> str:
    """The version name of the next full refresh.

    It follows the finished runs only, so a stopped refresh is taken up under the same name.
    """
    return _next_run_id(_finished_runs(spark, layout), load_ts)


def incremental_run_id(spark: SparkSession, layout: Layout, load_ts: dt.datetime) -> str:
    """The version name of the next incremental run, which sorts behind every finished run and bronze version.

    A stopped run has neither, so it is taken up under the same name.
    """
    bases = [current_version(spark, layout, "bronze", t) for t in ("crm_sales_details", "crm_cust_info")]
    return _next_run_id(_finished_runs(spark, layout) + [_run_of(path) for path in bases if path], load_ts)


def incremental_refresh(
    spark: SparkSession,
    layout: Layout,
    landing_lines: DataFrame,
    as_of: dt.date = AS_OF,
    load_ts: dt.datetime = LOAD_TS,
    max_errors: int = MAX_BAD_LINES,
) -> DataFrame:
    """Ingest new landing files, merge them into bronze, then rebuild silver and gold.

    Landing files handled by an earlier run (by file name) are skipped and
    invalid lines are set aside.  The run appends only its ingested rows to
    the bronze update logs; bronze sales and customers are read as their
    base version with the logs applied (resent order lines replace their
    earlier version, new customer records are added), so a daily run writes
    in proportion to the landing files, not to the warehouse.  Silver and
    gold are then rebuilt from the merged bronze, so every table equals a
    full rebuild from the merged inputs.
    """
    run_id = incremental_run_id(spark, layout, load_ts)
    seen = landed_files(spark, layout)
    names = landing_lines.select("file_name").distinct()
    fresh = names if seen is None else names.join(seen, "file_name", "left_anti")
    # Written first: a run that is taken up again handles the same files, whatever has arrived since.
    chosen, _ = write_once(fresh, layout.version_dir("ops", "landing_files", run_id))
    new_lines = landing_lines.join(spark.read.parquet(chosen), "file_name", "left_semi")
    write_once(landing.ingest(new_lines, "sales_details", max_errors), layout.version_dir("bronze", SALES_UPDATES, run_id))
    write_once(landing.ingest(new_lines, "cust_info", max_errors), layout.version_dir("bronze", CUSTOMER_UPDATES, run_id))
    write_once(landing.quarantine_landing_lines(new_lines, max_errors), layout.version_dir("ops", "quarantine", run_id))
    # Written last: the run's files count as handled only once their rows are logged.
    write_once(landing.landing_file_audit(new_lines, max_errors), layout.version_dir("ops", "landing_audit", run_id))
    return _rebuild(spark, layout, run_id, as_of, load_ts)


def _rebuild(spark: SparkSession, layout: Layout, run_id: str, as_of: dt.date, load_ts: dt.datetime) -> DataFrame:
    """Silver and gold from the merged bronze tables; returns the row counts of all layers."""
    current = merged_bronze(spark, layout)
    rows = [("bronze", t, current[t].count()) for t in TABLES]
    silver_audit = load_silver(spark, current, layout, run_id, as_of, load_ts)
    rows += [("silver", r.table_name, r.rows_loaded) for r in silver_audit.collect()]
    gold_counts = build_gold(_published_star(spark, layout, as_of, load_ts), layout, run_id)
    rows += [("gold", r.object_name, r.row_count) for r in gold_counts.collect()]
    return _layer_counts(spark, rows)


def last_loaded_file(audit: DataFrame, source: str = "sales_details") -> str | None:
    """The file of a landing audit that was loaded last, then has the greatest name."""
    loaded = audit.where((F.col("source") == source) & (F.col("status") == landing.LOADED))
    return loaded.agg(F.max(F.struct("arrived_at", "file_name"))["file_name"]).first()[0]


def withdraw_landing_file(
    spark: SparkSession, layout: Layout, file_name: str, as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS
) -> DataFrame:
    """Take back a landing file, so that every layer is as if it had never arrived; returns bronze sales.

    Bronze applies its update logs when it is read, so leaving out the file's
    rows brings back what they had replaced.  Later refreshes skip the file.
    Withdrawing a file again, or one that was never loaded, changes no table.
    """
    slot = f"{layout.table_dir('ops', WITHDRAWN)}/file={uuid.uuid5(uuid.NAMESPACE_URL, file_name).hex}"
    landed = landed_files(spark, layout)
    known = landed is not None and landed.where(F.col("file_name") == file_name).count() > 0
    decision = spark.createDataFrame([(file_name,)], "file_name string")
    write_once(decision, slot)
    done = [path for _, path in completed_slots(spark, layout.table_dir("ops", WITHDRAWALS), "run=")]
    if known and not (done and spark.read.parquet(*done).where(F.col("file_name") == file_name).count()):
        silver = completed_slots(spark, layout.table_dir("silver", TABLES[0]), "run=")
        run_id = _next_run_id([*_finished_runs(spark, layout), *(name.split("=", 1)[1] for name, _ in silver)], load_ts)
        _rebuild(spark, layout, run_id, as_of, load_ts)
        # Written last: a withdrawal that was stopped before is taken up again.
        write_once(decision, layout.version_dir("ops", WITHDRAWALS, run_id))
    return merged_bronze(spark, layout)["crm_sales_details"]


# ---------------------------------------------------------------------------
# DuckDB SQL stating the row counts of published objects.


def _count_sql(label_columns: str, statement: str) -> str:
    return f"SELECT {label_columns}, count(*) AS row_count FROM ({statement})"


def _build_gold_sql() -> str:
    from quarry.plans.gold import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_SALES_SQL
    from quarry.plans.reports import REPORT_CUSTOMERS_SQL, REPORT_PRODUCTS_SQL

    statements = {
        "dim_customers": DIM_CUSTOMERS_SQL,
        "dim_products": DIM_PRODUCTS_SQL,
        "fact_sales": FACT_SALES_SQL,
        "report_customers": REPORT_CUSTOMERS_SQL,
        "report_products": REPORT_PRODUCTS_SQL,
    }
    return "\nUNION ALL\n".join(_count_sql(f"'{name}' AS object_name", sql) for name, sql in statements.items())


BUILD_GOLD_SQL = _build_gold_sql()
