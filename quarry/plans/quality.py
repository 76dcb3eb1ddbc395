"""Data-quality checks over the silver and gold layers.

Every check returns the offending (or, for profiles, the distinct) rows, so
an empty result means the check passed.  Row-level checks are filters that
run in the scan; key checks are aggregations; referential checks are
anti-joins on deduplicated parent keys.  ``quality_suite`` turns all checks
into one violation count per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.config import AS_OF
from quarry.functions.keys import match_key
from quarry.operators.joins import fits_broadcast, left_join_small, missing_parents, sized_broadcast, with_presence
from quarry.plans.gold import with_gold
from quarry.plans.silver import AS_OF_SQL, silver_ctes

# Text columns expected to carry no leading or trailing spaces, per table.
# The category lookup is checked as delivered (bronze); the others after cleaning.
TRIMMED_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname", "cst_gndr", "cst_key"],
    "crm_prd_info": ["prd_nm"],
    "crm_sales_details": ["sls_ord_num"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}

# Coded columns whose distinct values are profiled, per table.
PROFILED_COLUMNS = {
    "crm_cust_info": ["cst_gndr", "cst_marital_status"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}

# Referential checks: relation name, and the child and parent it relates.
ORPHAN_RELATIONS = ["sales_product", "sales_customer", "location_customer"]

# Raw product line codes that would not map cleanly when written in lower case.
LOWER_CASE_LINE_CODES = ["m", "r", "s", "t"]

BIRTHDATE_MAX_YEARS = 110


def has_outer_spaces(c: Column) -> Column:
    """A non-NULL value that differs from itself with spaces removed at both ends."""
    return c.isNotNull() & (c != F.trim(c))


def negative_cost() -> Column:
    return F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)


def unclean_product_line() -> Column:
    """Raw product lines that are lower-case codes, NULL, or start with a space."""
    line = F.col("prd_line")
    return F.coalesce(F.rtrim(line).isin(LOWER_CASE_LINE_CODES) | line.isNull() | line.startswith(" "), F.lit(True))


def product_dates_out_of_order() -> Column:
    return F.coalesce(F.col("prd_start_dt") > F.col("prd_end_dt"), F.lit(False))


def sales_dates_out_of_order() -> Column:
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    return F.coalesce(o > s, F.lit(False)) | F.coalesce(o > d, F.lit(False)) | F.coalesce(s > d, F.lit(False))


def sales_inconsistent() -> Column:
    """Sales differing from quantity times price, a missing value, or non-positive sales or quantity."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return (
        s.isNull()
        | q.isNull()
        | p.isNull()
        | (s.cast("long") != q.cast("long") * p.cast("long"))
        | (s <= 0)
        | (q <= 0)
    )


def birthdate_out_of_range(as_of: dt.date = AS_OF, max_years: int = 110) -> Column:
    b, today = F.col("bdate"), F.lit(as_of)
    return F.coalesce((b > today) | (b < F.add_months(today, -12 * max_years)), F.lit(False))


def _melt(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``(table_name, column_name, value)`` rows, one per row and listed column."""
    return df.select(*columns).unpivot([], list(columns), "column_name", "value").select(
        F.lit(table).alias("table_name"), "column_name", "value"
    )


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or repeated, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter((F.col("row_count") > 1) | F.col(key).isNull())
    )


def check_customer_id_keys(customers: DataFrame) -> DataFrame:
    return check_primary_key(customers, "cst_id")


def check_product_id_keys(products: DataFrame) -> DataFrame:
    return check_primary_key(products, "prd_id")


def check_unwanted_spaces(tables: dict[str, DataFrame], columns: dict[str, list[str]] = TRIMMED_COLUMNS) -> DataFrame:
    """Values with leading or trailing spaces, one row per table row and column."""
    parts = [_melt(tables[t], t, cols) for t, cols in columns.items()]
    melted = parts[0]
    for p in parts[1:]:
        melted = melted.unionByName(p)
    return melted.filter(has_outer_spaces(F.col("value")))


def check_negative_cost(products: DataFrame) -> DataFrame:
    return products.filter(negative_cost()).select("prd_id", "prd_cost")


def check_product_line_codes(bronze_products: DataFrame) -> DataFrame:
    """Raw product lines that are lower-case codes, NULL, or start with a space."""
    return bronze_products.filter(unclean_product_line()).select("prd_id", "prd_line")


def check_product_dates(products: DataFrame) -> DataFrame:
    return products.filter(product_dates_out_of_order()).select("prd_id", "prd_sls_key", "prd_start_dt", "prd_end_dt")


def check_sales_dates(sales: DataFrame) -> DataFrame:
    return sales.filter(sales_dates_out_of_order()).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def check_sales_identity(sales: DataFrame) -> DataFrame:
    """Lines still inconsistent after repair, ordered by sales, quantity, price."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return (
        sales.filter(sales_inconsistent())
        .select("sls_sales", "sls_quantity", "sls_price")
        .orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())
    )


def check_orphans(sales: DataFrame, products: DataFrame, customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Child values with no parent row: ``(relation, value)``, repeats kept."""
    sales_product = missing_parents(sales, match_key("sls_prd_key"), products, match_key("prd_sls_key")).select(
        F.lit("sales_product").alias("relation"), F.col("sls_prd_key").alias("value")
    )
    sales_customer = missing_parents(sales, F.col("sls_cust_id"), customers, F.col("cst_id")).select(
        F.lit("sales_customer").alias("relation"), F.col("sls_cust_id").cast("string").alias("value")
    )
    location_customer = missing_parents(locations, match_key("cid"), customers, match_key("cst_key")).select(
        F.lit("location_customer").alias("relation"), F.col("cid").alias("value")
    )
    return sales_product.unionByName(sales_customer).unionByName(location_customer)


def check_unused_categories(bronze_categories: DataFrame, products: DataFrame) -> DataFrame:
    return missing_parents(bronze_categories, match_key("id"), products, match_key("prd_cat_id")).select("id")


def check_key_prefix(demographics: DataFrame, customers: DataFrame, prefix: str = "AW") -> DataFrame:
    """Distinct customer keys of either table that do not start with ``prefix`` (any case)."""
    keys = demographics.select(F.col("cid").alias("key_value")).union(
        customers.select(F.col("cst_key").alias("key_value"))
    )
    v = F.col("key_value")
    return keys.filter(v.isNotNull() & (F.upper(F.substr(v, F.lit(1), F.lit(len(prefix)))) != prefix.upper())).distinct()


def check_birthdate_range(
    demographics: DataFrame, as_of: dt.date = AS_OF, max_years: int = BIRTHDATE_MAX_YEARS
) -> DataFrame:
    return demographics.filter(birthdate_out_of_range(as_of, max_years)).select("bdate")


def check_gold_unique_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Surrogate keys occurring more than once in either dimension."""

    def repeated(df: DataFrame, key: str, name: str) -> DataFrame:
        return (
            df.groupBy(F.col(key).alias("surrogate_key"))
            .agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1)
            .select(F.lit(name).alias("dimension"), "surrogate_key", "duplicate_count")
        )

    return repeated(customers, "customer_key", "dim_customers").unionByName(
        repeated(products, "product_key", "dim_products")
    )


def check_star_integrity(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    broadcast_customers: bool | None = None,
    broadcast_products: bool | None = None,
) -> DataFrame:
    """Fact rows whose product or customer key finds no dimension row (NULL never matches)."""
    joined = fact
    for keys, key, found, broadcast in (
        (products, "product_key", "__has_product", broadcast_products),
        (customers, "customer_key", "__has_customer", broadcast_customers),
    ):
        if broadcast is None:
            broadcast = fits_broadcast(keys)
        if broadcast:
            joined = left_join_small(joined, keys.select(key, F.lit(True).alias(found)), key, broadcast)
        else:
            joined = with_presence(joined, keys, key, found)
    return joined.filter(~F.coalesce("__has_product", F.lit(False)) | ~F.coalesce("__has_customer", F.lit(False))).select(
        "order_number", "product_key", "customer_key", "order_date", "sales_amount"
    )


def check_customer_fanout(customers: DataFrame) -> DataFrame:
    """Customer ids with more than one dimension row."""
    return (
        customers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("dimension_rows"))
        .filter(F.col("dimension_rows") > 1)
    )


def profile_domains(tables: dict[str, DataFrame], columns: dict[str, list[str]] = PROFILED_COLUMNS) -> DataFrame:
    """Distinct exact values of coded columns with their row counts (NULL is a value)."""
    parts = [_melt(tables[t], t, cols) for t, cols in columns.items()]
    melted = parts[0]
    for p in parts[1:]:
        melted = melted.unionByName(p)
    return melted.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def check_key_parts(bronze_products: DataFrame, bronze_categories: DataFrame, bronze_sales: DataFrame) -> DataFrame:
    """Match report on the two parts of the product key.

    Category ids derived from the products are matched against the lookup,
    and sales product numbers against the products' derived numbers.
    """
    category_id = F.replace(F.substr("prd_key", F.lit(1), F.lit(5)), F.lit("-"), F.lit("_"))
    product_number = F.substr("prd_key", F.lit(7))

    def report(values: DataFrame, parents: DataFrame, part: str) -> DataFrame:
        counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("row_count"))
        known = parents.filter(F.col("__parent").isNotNull()).distinct().withColumn("__known", F.lit(True))
        joined = counted.join(sized_broadcast(known), match_key("value") == F.col("__parent"), "left")
        return joined.select(
            F.lit(part).alias("key_part"),
            "value",
            F.coalesce(F.col("__known"), F.lit(False)).alias("matched"),
            "row_count",
        )

    categories = report(
        bronze_products.select(category_id.alias("value")),
        bronze_categories.select(match_key("id").alias("__parent")),
        "category_id",
    )
    numbers = report(
        bronze_sales.select(F.col("sls_prd_key").alias("value")),
        bronze_products.select(match_key(product_number).alias("__parent")),
        "product_number",
    )
    return categories.unionByName(numbers)


def suite_check_names() -> list[str]:
    """Every count the suite reports, in a fixed order."""
    names = ["check_customer_id_keys", "check_product_id_keys"]
    names += [f"check_unwanted_spaces:{t}.{c}" for t, cols in TRIMMED_COLUMNS.items() for c in cols]
    names += [
        "check_negative_cost",
        "check_product_line_codes",
        "check_product_dates",
        "check_sales_dates",
        "check_sales_identity",
    ]
    names += [f"check_orphans:{r}" for r in ORPHAN_RELATIONS]
    names += ["check_unused_categories", "check_key_prefix", "check_birthdate_range"]
    names += ["check_gold_unique_keys:dim_customers", "check_gold_unique_keys:dim_products"]
    names += ["check_star_integrity", "check_customer_fanout"]
    return names


def _row_check_counts(df: DataFrame, flags: list[tuple[str, Column]]) -> DataFrame:
    """``(check_name, violations)`` for several row-level checks in one scan of ``df``.

    The counts are a global aggregation, combined within each task, so the
    scan yields one small row whatever the table's size.
    """
    counts = df.agg(*[F.count(F.when(pred, F.lit(1))).alias(f"c{i}") for i, (_, pred) in enumerate(flags)])
    pairs = [F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("violations")) for i, (name, _) in
             enumerate(flags)]
    return counts.select(F.explode(F.array(*pairs)).alias("p")).select("p.check_name", "p.violations")


def _rows_of(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def _spaces_flags(table: str) -> list[tuple[str, Column]]:
    return [(f"check_unwanted_spaces:{table}.{c}", has_outer_spaces(F.col(c))) for c in TRIMMED_COLUMNS[table]]


def silver_check_counts(
    bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], as_of: dt.date = AS_OF
) -> DataFrame:
    """Violation counts of the checks that read silver (and the bronze lookups).

    Row-level checks of one table share a single scan of it; key and
    referential checks are one aggregation or anti-join each.
    """
    orphans = check_orphans(
        silver["crm_sales_details"], silver["crm_prd_info"], silver["crm_cust_info"], silver["erp_loc_a101"]
    )
    parts = [
        _rows_of(check_customer_id_keys(silver["crm_cust_info"]), "check_customer_id_keys"),
        _rows_of(check_product_id_keys(silver["crm_prd_info"]), "check_product_id_keys"),
        _row_check_counts(silver["crm_cust_info"], _spaces_flags("crm_cust_info")),
        _row_check_counts(
            silver["crm_prd_info"],
            _spaces_flags("crm_prd_info")
            + [("check_negative_cost", negative_cost()), ("check_product_dates", product_dates_out_of_order())],
        ),
        _row_check_counts(
            silver["crm_sales_details"],
            _spaces_flags("crm_sales_details")
            + [("check_sales_dates", sales_dates_out_of_order()), ("check_sales_identity", sales_inconsistent())],
        ),
        _row_check_counts(bronze["erp_px_cat_g1v2"], _spaces_flags("erp_px_cat_g1v2")),
        _row_check_counts(bronze["crm_prd_info"], [("check_product_line_codes", unclean_product_line())]),
        _row_check_counts(silver["erp_cust_az12"], [("check_birthdate_range", birthdate_out_of_range(as_of))]),
        orphans.groupBy(F.concat(F.lit("check_orphans:"), "relation").alias("check_name")).agg(
            F.count(F.lit(1)).alias("violations")
        ),
        _rows_of(check_unused_categories(bronze["erp_px_cat_g1v2"], silver["crm_prd_info"]), "check_unused_categories"),
        _rows_of(check_key_prefix(silver["erp_cust_az12"], silver["crm_cust_info"]), "check_key_prefix"),
    ]
    return _union(parts)


def gold_check_counts(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    broadcast_customers: bool | None = None,
    broadcast_products: bool | None = None,
) -> DataFrame:
    """Violation counts of the checks that read gold."""
    parts = [
        check_gold_unique_keys(customers, products)
        .groupBy(F.concat(F.lit("check_gold_unique_keys:"), "dimension").alias("check_name"))
        .agg(F.count(F.lit(1)).alias("violations")),
        _rows_of(
            check_star_integrity(fact, customers, products, broadcast_customers, broadcast_products),
            "check_star_integrity",
        ),
        _rows_of(check_customer_fanout(customers), "check_customer_fanout"),
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violation_counts(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per name in ``names`` with its violation count, zeros included."""
    spark = counts.sparkSession
    summed = counts.groupBy("check_name").agg(F.sum("violations").alias("violations"))
    # The list of check names is fixed by the suite, not by the data.
    catalogue = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "check_name string, __order int")
    return (
        F.broadcast(catalogue)
        .join(summed, "check_name", "left")
        .select("check_name", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"), "__order")
        .orderBy("__order")
        .drop("__order")
    )


def silver_check_names() -> list[str]:
    return [n for n in suite_check_names() if n not in gold_check_names()]


def gold_check_names() -> list[str]:
    return ["check_gold_unique_keys:dim_customers", "check_gold_unique_keys:dim_products", "check_star_integrity",
            "check_customer_fanout"]


def quality_suite(
    bronze: Mapping[str, DataFrame],
    silver: Mapping[str, DataFrame],
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    as_of: dt.date = AS_OF,
    broadcast_customers: bool | None = None,
    broadcast_products: bool | None = None,
) -> DataFrame:
    """One violation count per check (and per checked column, relation or dimension)."""
    gold = gold_check_counts(fact, customers, products, broadcast_customers, broadcast_products)
    return violation_counts(silver_check_counts(bronze, silver, as_of).unionByName(gold), suite_check_names())


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same checks.


def _with_silver(select: str) -> str:
    return f"WITH {silver_ctes()}\n{select}"


_CHECK_CUSTOMER_ID_KEYS_BODY = """
SELECT cst_id, count(*) AS row_count FROM silver_crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_CUSTOMER_ID_KEYS_SQL = _with_silver(_CHECK_CUSTOMER_ID_KEYS_BODY)

_CHECK_PRODUCT_ID_KEYS_BODY = """
SELECT prd_id, count(*) AS row_count FROM silver_crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_PRODUCT_ID_KEYS_SQL = _with_silver(_CHECK_PRODUCT_ID_KEYS_BODY)


def _spaces_sql() -> str:
    parts = []
    for table, cols in TRIMMED_COLUMNS.items():
        source = table if table == "erp_px_cat_g1v2" else f"silver_{table}"
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value FROM {source} "
                f"WHERE {c} IS NOT NULL AND {c} <> trim({c})"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_UNWANTED_SPACES_SQL = _with_silver(_spaces_sql())

_CHECK_NEGATIVE_COST_BODY = """
SELECT prd_id, prd_cost FROM silver_crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
"""

CHECK_NEGATIVE_COST_SQL = _with_silver(_CHECK_NEGATIVE_COST_BODY)

CHECK_PRODUCT_LINE_CODES_SQL = """
SELECT prd_id, prd_line FROM crm_prd_info
WHERE rtrim(prd_line) IN ('m', 'r', 's', 't') OR prd_line IS NULL OR prd_line LIKE ' %'
"""

_CHECK_PRODUCT_DATES_BODY = """
SELECT prd_id, prd_sls_key, prd_start_dt, prd_end_dt FROM silver_crm_prd_info WHERE prd_start_dt > prd_end_dt
"""

CHECK_PRODUCT_DATES_SQL = _with_silver(_CHECK_PRODUCT_DATES_BODY)

_CHECK_SALES_DATES_BODY = """
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt OR sls_ship_dt > sls_due_dt
"""

CHECK_SALES_DATES_SQL = _with_silver(_CHECK_SALES_DATES_BODY)

_CHECK_SALES_IDENTITY_BODY = """
SELECT sls_sales, sls_quantity, sls_price FROM silver_crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price OR sls_sales <= 0 OR sls_quantity <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
"""

CHECK_SALES_IDENTITY_SQL = _with_silver(_CHECK_SALES_IDENTITY_BODY)

_ORPHANS_BODY = """
SELECT 'sales_product' AS relation, s.sls_prd_key AS value FROM silver_crm_sales_details s
WHERE s.sls_prd_key IS NOT NULL AND upper(rtrim(s.sls_prd_key)) NOT IN (
  SELECT upper(rtrim(prd_sls_key)) FROM silver_crm_prd_info WHERE prd_sls_key IS NOT NULL)
UNION ALL
SELECT 'sales_customer', CAST(s.sls_cust_id AS VARCHAR) FROM silver_crm_sales_details s
WHERE s.sls_cust_id IS NOT NULL AND s.sls_cust_id NOT IN (
  SELECT cst_id FROM silver_crm_cust_info WHERE cst_id IS NOT NULL)
UNION ALL
SELECT 'location_customer', l.cid FROM silver_erp_loc_a101 l
WHERE l.cid IS NOT NULL AND upper(rtrim(l.cid)) NOT IN (
  SELECT upper(rtrim(cst_key)) FROM silver_crm_cust_info WHERE cst_key IS NOT NULL)
"""

CHECK_ORPHANS_SQL = _with_silver(_ORPHANS_BODY)

_CHECK_UNUSED_CATEGORIES_BODY = """
SELECT id FROM erp_px_cat_g1v2
WHERE id IS NOT NULL AND upper(rtrim(id)) NOT IN (
  SELECT upper(rtrim(prd_cat_id)) FROM silver_crm_prd_info WHERE prd_cat_id IS NOT NULL)
"""

CHECK_UNUSED_CATEGORIES_SQL = _with_silver(_CHECK_UNUSED_CATEGORIES_BODY)

_CHECK_KEY_PREFIX_BODY = """
SELECT DISTINCT key_value FROM (
  SELECT cid AS key_value FROM silver_erp_cust_az12 UNION ALL SELECT cst_key FROM silver_crm_cust_info)
WHERE key_value IS NOT NULL AND upper(substr(key_value, 1, 2)) <> 'AW'
"""

CHECK_KEY_PREFIX_SQL = _with_silver(_CHECK_KEY_PREFIX_BODY)

_CHECK_BIRTHDATE_RANGE_BODY = f"""
SELECT bdate FROM silver_erp_cust_az12
WHERE bdate > {AS_OF_SQL} OR bdate < CAST({AS_OF_SQL} - INTERVAL {BIRTHDATE_MAX_YEARS} YEAR AS DATE)
"""

CHECK_BIRTHDATE_RANGE_SQL = _with_silver(_CHECK_BIRTHDATE_RANGE_BODY)

_GOLD_UNIQUE_BODY = """
SELECT 'dim_customers' AS dimension, customer_key AS surrogate_key, count(*) AS duplicate_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products GROUP BY product_key HAVING count(*) > 1
"""

CHECK_GOLD_UNIQUE_KEYS_SQL = with_gold(_GOLD_UNIQUE_BODY)

_STAR_INTEGRITY_BODY = """
SELECT f.order_number, f.product_key, f.customer_key, f.order_date, f.sales_amount
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE p.product_key IS NULL OR c.customer_key IS NULL
"""

CHECK_STAR_INTEGRITY_SQL = with_gold(_STAR_INTEGRITY_BODY)

_CUSTOMER_FANOUT_BODY = """
SELECT customer_id, count(*) AS dimension_rows FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
"""

CHECK_CUSTOMER_FANOUT_SQL = with_gold(_CUSTOMER_FANOUT_BODY)


def _profile_sql() -> str:
    parts = []
    for table, cols in PROFILED_COLUMNS.items():
        source = table if table == "erp_px_cat_g1v2" else f"silver_{table}"
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
                f"FROM {source} GROUP BY {c}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_DOMAINS_SQL = _with_silver(_profile_sql())

CHECK_KEY_PARTS_SQL = """
WITH cat_ids AS (
  SELECT replace(substr(prd_key, 1, 5), '-', '_') AS value, count(*) AS row_count FROM crm_prd_info GROUP BY 1
), numbers AS (
  SELECT sls_prd_key AS value, count(*) AS row_count FROM crm_sales_details GROUP BY 1
)
SELECT 'category_id' AS key_part, value,
       value IS NOT NULL AND upper(rtrim(value)) IN (
         SELECT upper(rtrim(id)) FROM erp_px_cat_g1v2 WHERE id IS NOT NULL) AS matched,
       row_count
FROM cat_ids
UNION ALL
SELECT 'product_number', value,
       value IS NOT NULL AND upper(rtrim(value)) IN (
         SELECT upper(rtrim(substr(prd_key, 7))) FROM crm_prd_info WHERE prd_key IS NOT NULL) AS matched,
       row_count
FROM numbers
"""


def _suite_sql() -> str:
    names = suite_check_names()
    catalogue = ", ".join(f"('{n}', {i})" for i, n in enumerate(names))
    spaces = " UNION ALL ".join(
        f"SELECT 'check_unwanted_spaces:{t}.{c}' AS check_name FROM "
        f"{t if t == 'erp_px_cat_g1v2' else 'silver_' + t} WHERE {c} IS NOT NULL AND {c} <> trim({c})"
        for t, cols in TRIMMED_COLUMNS.items()
        for c in cols
    )

    def wrap(name: str, body: str) -> str:
        return f"SELECT '{name}' AS check_name FROM ({body})"

    violations = " UNION ALL ".join(
        [
            wrap("check_customer_id_keys", _CHECK_CUSTOMER_ID_KEYS_BODY),
            wrap("check_product_id_keys", _CHECK_PRODUCT_ID_KEYS_BODY),
            spaces,
            wrap("check_negative_cost", _CHECK_NEGATIVE_COST_BODY),
            wrap("check_product_line_codes", CHECK_PRODUCT_LINE_CODES_SQL),
            wrap("check_product_dates", _CHECK_PRODUCT_DATES_BODY),
            wrap("check_sales_dates", _CHECK_SALES_DATES_BODY),
            wrap("check_sales_identity", _CHECK_SALES_IDENTITY_BODY),
            f"SELECT 'check_orphans:' || relation AS check_name FROM ({_ORPHANS_BODY})",
            wrap("check_unused_categories", _CHECK_UNUSED_CATEGORIES_BODY),
            wrap("check_key_prefix", _CHECK_KEY_PREFIX_BODY),
            wrap("check_birthdate_range", _CHECK_BIRTHDATE_RANGE_BODY),
            f"SELECT 'check_gold_unique_keys:' || dimension AS check_name FROM ({_GOLD_UNIQUE_BODY})",
            wrap("check_star_integrity", _STAR_INTEGRITY_BODY),
            wrap("check_customer_fanout", _CUSTOMER_FANOUT_BODY),
        ]
    )
    return with_gold(f"""
, violations AS ({violations}),
catalogue(check_name, ord) AS (VALUES {catalogue})
SELECT c.check_name, CAST(count(v.check_name) AS BIGINT) AS violations
FROM catalogue c LEFT JOIN violations v ON c.check_name = v.check_name
GROUP BY c.check_name, c.ord ORDER BY c.ord
""")


QUALITY_SUITE_SQL = _suite_sql()
