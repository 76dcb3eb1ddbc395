"""Runnable jobs: each takes a SparkSession and a folder of source tables.

The folder holds one Parquet file per table (``crm_cust_info.parquet`` and so
on).  Every job reads what it needs from there, derives silver and gold, and
returns its result as a DataFrame; nothing is collected to the Spark driver.
The numbered gold dimensions are built once per process and reused by later
jobs over the same, unchanged files.  Run parameters are the defaults of
:mod:`quarry.config`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import analytics, backlog, changes, gold, landing, products, quality, reports
from quarry.plans.star import Star
from quarry.sources.tables import read_large_table


# Stars built in this process, newest last: a later job over unchanged source
# files reuses the numbered dimensions instead of building them again.
_STARS: dict[tuple, Star] = {}
_STARS_KEPT = 4


def _star(spark: SparkSession, folder: str) -> Star:
    from quarry.schemas import TABLES
    from quarry.sources.files import fingerprint
    from quarry.sources.tables import table_path

    key = (
        spark.sparkContext.applicationId,
        folder,
        tuple(fingerprint(spark, table_path(folder, t)) for t in TABLES),
    )
    star = _STARS.pop(key, None) or Star.from_folder(spark, folder)
    _STARS[key] = star
    while len(_STARS) > _STARS_KEPT:
        _STARS.pop(next(iter(_STARS)))
    return star


def _checked_tables(star: Star, columns: dict[str, list[str]]) -> dict[str, DataFrame]:
    """Silver tables for the listed names, except the category lookup, which is checked as delivered."""
    return {t: star.bronze[t] if t == "erp_px_cat_g1v2" else star.silver[t] for t in columns}


# Silver layer ---------------------------------------------------------------


def silver_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).silver["crm_cust_info"]


def silver_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).silver["crm_prd_info"]


def silver_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).silver["crm_sales_details"]


def silver_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).silver["erp_cust_az12"]


def silver_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).silver["erp_loc_a101"]


def silver_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).silver["erp_px_cat_g1v2"]


# Gold layer -----------------------------------------------------------------


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_products


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_sales


# Analytics ------------------------------------------------------------------


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_day(_star(spark, folder).fact_sales)


def sales_by_month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_month_of_year(_star(spark, folder).fact_sales)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_month(_star(spark, folder).fact_sales)


def sales_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_year_month(_star(spark, folder).fact_sales)


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_year(_star(spark, folder).fact_sales)


def running_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.running_sales_by_month(_star(spark, folder).fact_sales)


def running_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.running_sales_by_year(_star(spark, folder).fact_sales)


def product_year_performance(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.product_year_performance(star.fact_sales, star.dim_products, star.products_fit_broadcast)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.category_share(star.fact_sales, star.dim_products, star.products_fit_broadcast)


def product_cost_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_cost_ranges(_star(spark, folder).dim_products)


def customer_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_segment_counts(_star(spark, folder).fact_sales)


def sales_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.sales_by_category_month(star.fact_sales, star.dim_products, star.products_fit_broadcast)


def sales_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.sales_by_country_year(star.wide_sales, star.dim_customers, star.customers_fit_broadcast)


def sales_by_product_line_year(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.sales_by_product_line_year(star.fact_sales, star.dim_products, star.products_fit_broadcast)


def customer_first_order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_first_order_cohorts(_star(spark, folder).fact_sales)


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_customers_by_month(_star(spark, folder).fact_sales)


def approx_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_customers_by_year(_star(spark, folder).fact_sales)


def product_margin_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly margin per product at the cost valid on each order date."""
    silver = _star(spark, folder).silver
    return products.product_margin_by_year(silver["crm_sales_details"], silver["crm_prd_info"])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share orders, for cross-selling."""
    return products.products_bought_together(_star(spark, folder).bronze["crm_sales_details"])


def order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders not yet shipped on each day, for planning shipments."""
    return backlog.order_backlog_by_day(_star(spark, folder).silver["crm_sales_details"])


def customer_retention_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each segment's customers still ordering 6 and 12 months after their first order."""
    from quarry.plans import customers

    return customers.customer_retention_by_segment(_star(spark, folder).fact_sales)


def customer_repurchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each customer is to order again within six months."""
    from quarry.plans import customers

    return customers.customer_repurchase_scores(_star(spark, folder).fact_sales)


# Reports --------------------------------------------------------------------


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return reports.report_customers(star.fact_sales, star.dim_customers, star.as_of, star.customers_fit_broadcast)


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return reports.report_products(star.fact_sales, star.dim_products, star.as_of, star.products_fit_broadcast)


# Data quality ---------------------------------------------------------------


def check_customer_id_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_customer_id_keys(_star(spark, folder).silver["crm_cust_info"])


def check_product_id_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_product_id_keys(_star(spark, folder).silver["crm_prd_info"])


def check_unwanted_spaces(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return quality.check_unwanted_spaces(_checked_tables(star, quality.TRIMMED_COLUMNS))


def check_negative_cost(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_negative_cost(_star(spark, folder).silver["crm_prd_info"])


def check_product_line_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_product_line_codes(_star(spark, folder).bronze["crm_prd_info"])


def check_product_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_product_dates(_star(spark, folder).silver["crm_prd_info"])


def check_sales_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sales_dates(_star(spark, folder).silver["crm_sales_details"])


def check_sales_identity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sales_identity(_star(spark, folder).silver["crm_sales_details"])


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder).silver
    return quality.check_orphans(s["crm_sales_details"], s["crm_prd_info"], s["crm_cust_info"], s["erp_loc_a101"])


def check_unused_categories(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return quality.check_unused_categories(star.bronze["erp_px_cat_g1v2"], star.silver["crm_prd_info"])


def check_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder).silver
    return quality.check_key_prefix(s["erp_cust_az12"], s["crm_cust_info"])


def check_birthdate_range(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return quality.check_birthdate_range(star.silver["erp_cust_az12"], star.as_of)


def check_gold_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return quality.check_gold_unique_keys(star.dim_customers, star.dim_products)


def check_star_integrity(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return quality.check_star_integrity(
        star.fact_sales, star.dim_customers, star.dim_products, star.customers_fit_broadcast, star.products_fit_broadcast
    )


def check_customer_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_customer_fanout(_star(spark, folder).dim_customers)


def check_key_parts(spark: SparkSession, folder: str) -> DataFrame:
    b = _star(spark, folder).bronze
    return quality.check_key_parts(b["crm_prd_info"], b["erp_px_cat_g1v2"], b["crm_sales_details"])


def profile_domains(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return quality.profile_domains(_checked_tables(star, quality.PROFILED_COLUMNS))


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return quality.quality_suite(
        star.bronze,
        star.silver,
        star.fact_sales,
        star.dim_customers,
        star.dim_products,
        star.as_of,
        star.customers_fit_broadcast,
        star.products_fit_broadcast,
    )


# Landing files ----------------------------------------------------------------


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_large_table(spark, folder, "landing_lines")


def ingest_landing_sales(spark: SparkSession, folder: str) -> DataFrame:
    return landing.ingest_landing_sales(_landing(spark, folder))


def ingest_landing_customers(spark: SparkSession, folder: str) -> DataFrame:
    return landing.ingest_landing_customers(_landing(spark, folder))


def quarantine_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing.quarantine_landing_lines(_landing(spark, folder))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_file_audit(_landing(spark, folder))


def merge_landing_sales(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return landing.merge_landing_sales(star.bronze["crm_sales_details"], _landing(spark, folder))


def merge_landing_customers(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return landing.merge_landing_customers(star.bronze["crm_cust_info"], _landing(spark, folder), star.load_ts)


def _landed_star(spark: SparkSession, folder: str) -> Star:
    """The warehouse as it is once the landing files are applied."""
    star = _star(spark, folder)
    return Star(landing.merged_tables(star.bronze, _landing(spark, folder)), star.as_of, star.load_ts)


def customer_segment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose segment changes through the landing files."""
    return changes.customer_segment_changes(_star(spark, folder), _landed_star(spark, folder))


def sales_reconciliation_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """What landing files, repairs and repeated dimension rows add to each month's source sales."""
    return changes.sales_reconciliation_by_month(_star(spark, folder), _landed_star(spark, folder))


# Layer loads ----------------------------------------------------------------


def _scratch_layout(spark: SparkSession, purpose: str):
    from quarry.plans.warehouse import Layout
    from quarry.session import run_folder

    return Layout(run_folder(spark, purpose))


def create_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Layers and twelve empty tables in a new warehouse folder; bronze typed as the given tables."""
    from quarry.plans import warehouse
    from quarry.schemas import TABLES
    from quarry.sources.tables import table_path

    bronze = {t: spark.read.parquet(table_path(folder, t)).schema for t in TABLES}
    return warehouse.create_layers(spark, _scratch_layout(spark, "layers"), reset=False, bronze=bronze)


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver reload into a new warehouse folder, the given tables standing for bronze."""
    from quarry.config import LOAD_TS
    from quarry.plans import warehouse

    star = _star(spark, folder)
    layout = _scratch_layout(spark, "silver")
    return warehouse.load_silver(spark, star.bronze, layout, warehouse.run_id_for(LOAD_TS), star.as_of, star.load_ts)


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold objects published into a new warehouse folder; returns their row counts."""
    from quarry.config import LOAD_TS
    from quarry.plans import warehouse

    return warehouse.build_gold(_star(spark, folder), _scratch_layout(spark, "gold"), warehouse.run_id_for(LOAD_TS))


def _published(df: DataFrame, table: str) -> DataFrame:
    from quarry.config import LOAD_TS
    from quarry.plans import warehouse

    return warehouse.publish_gold(df, _scratch_layout(df.sparkSession, table), table, warehouse.run_id_for(LOAD_TS))


def flat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales table, published into a new warehouse folder."""
    star = _star(spark, folder)
    fits = star.customers_fit_broadcast, star.products_fit_broadcast
    return _published(gold.flat_sales(star.wide_sales, star.dim_customers, star.dim_products, *fits), "flat_sales")


def report_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly sales report with subtotals, published into a new warehouse folder."""
    star = _star(spark, folder)
    fits = star.customers_fit_broadcast, star.products_fit_broadcast
    report = reports.report_sales_monthly(star.fact_sales, star.dim_customers, star.dim_products, *fits)
    return _published(report, "report_sales_monthly").orderBy("order_month", "level", "country", "category")


# Planning -------------------------------------------------------------------


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Sales forecast for the twelve months after the last month with sales."""
    from quarry.plans import forecast

    return forecast.monthly_sales_forecast(_star(spark, folder).fact_sales)


def monthly_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well the forecast model predicts the last twelve months when fitted on the months before."""
    from quarry.plans import forecast

    monthly = forecast.monthly_totals(_star(spark, folder).fact_sales)
    error = forecast.holdout_error(monthly, forecast.HORIZON_MONTHS)
    return spark.createDataFrame(
        [(forecast.HORIZON_MONTHS, error)], "holdout_months int, mean_absolute_percentage_error double"
    )
