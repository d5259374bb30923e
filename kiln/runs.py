"""Runnable jobs over a folder of raw tables.

Each function takes a SparkSession and a folder holding the raw CRM/ERP
tables as ``<name>.parquet`` (and the raw extract lines as
``extract_lines.parquet``), runs one job end to end and returns its result
as a DataFrame. Jobs that write keep their warehouse in a new folder under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import rules
from kiln.operators import keys
from kiln.plans import analytics, checks, deliveries, gold, history, loads, profile, reports, silver, views
from kiln.schemas import BRONZE
from kiln.sources import extract
from kiln.sources.tables import read_all_raw, read_raw, table_path
from kiln.sources.warehouse import Warehouse
from kiln.sources.workspace import freeze, scratch_path, temporary
from kiln.streaming import jobs as streams
from kiln.streaming.jobs import StreamSource

AS_OF = rules.DEFAULT_AS_OF


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse in a new folder under the checkpoint root, with its own
    catalog namespaces (``<run>_bronze``, ``<run>_silver``, ...) so jobs
    sharing a session never repoint each other's tables."""
    root = scratch_path(spark, f"warehouse-{label}")
    run = root.rsplit("/", 2)[-2].replace("-", "_")
    return Warehouse(spark, root, prefix=f"{run}_")


@dataclass
class Star:
    """Silver tables and the gold star built from one snapshot of them."""

    raw: dict[str, DataFrame]
    silver: dict[str, DataFrame]
    dim_customers: DataFrame | None = None
    dim_products: DataFrame | None = None
    fact_sales: DataFrame | None = None


def build_star(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> Star:
    """Cleanse the raw tables and build the keyed dimensions and the fact.

    The dimensions are frozen when their keys are assigned, and the fact is
    keyed against those very rows, so all three come from one snapshot.
    """
    raw = read_all_raw(spark, source_dir)
    s = silver.build_silver(raw, as_of)
    star = Star(raw, s)
    star.dim_customers = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    star.dim_products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    star.fact_sales = gold.fact_sales(s["crm_sales_details"], star.dim_products, star.dim_customers, dealt=True)
    return star


def _silver(spark: SparkSession, source_dir: str, name: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return silver.BUILDERS[name](read_raw(spark, source_dir, name), as_of)


def _write_and_read(spark: SparkSession, label: str, layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build one table, publish it and read it back; intermediate tables go."""
    wh = new_warehouse(spark, label)
    with temporary(spark):
        written = wh.replace(layer, name, build())
    return wh.read_version(written)


# Silver tables -----------------------------------------------------------


def run_silver_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build one silver table, write it (replacing the previous version) and read it back."""
    return _write_and_read(spark, f"silver-{name}", "silver", name, lambda: _silver(spark, source_dir, name))


def silver_crm_cust_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver_table(spark, source_dir, "crm_cust_info")


def silver_crm_prd_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver_table(spark, source_dir, "crm_prd_info")


def silver_crm_sales_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver_table(spark, source_dir, "crm_sales_details")


def silver_erp_cust_az12(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver_table(spark, source_dir, "erp_cust_az12")


def silver_erp_loc_a101(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver_table(spark, source_dir, "erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver_table(spark, source_dir, "erp_px_cat_g1v2")


def _table_counts(audit: loads.LoadAudit, spark: SparkSession, layer: str) -> DataFrame:
    return audit.counts(spark, layer).select("table_name", "row_count")


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all six silver tables from the raw tables; rows per table."""
    wh = new_warehouse(spark, "load-silver")
    with loads.audited(spark, wh, "load_silver") as audit:
        loads.load_silver(spark, read_all_raw(spark, source_dir), wh, AS_OF, audit=audit)
    return _table_counts(audit, spark, "silver")


# Gold ----------------------------------------------------------------------


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension alone."""
    return gold.dim_customers(*[_silver(spark, source_dir, n) for n in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")])


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension alone."""
    return gold.dim_products(*[_silver(spark, source_dir, n) for n in ("crm_prd_info", "erp_px_cat_g1v2")])


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the customer dimension."""
    return _write_and_read(spark, "dim-customers", "gold", "dim_customers", lambda: _customers(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the product dimension."""
    return _write_and_read(spark, "dim-products", "gold", "dim_products", lambda: _products(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the sales fact with its two dimensions."""
    wh = new_warehouse(spark, "fact-sales")
    audit = loads.build_gold(spark, silver.build_silver(read_all_raw(spark, source_dir), AS_OF), wh)
    return loads.gold_tables(wh, audit)["fact_sales"]


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, then materialise the three gold tables; rows per gold table."""
    wh = new_warehouse(spark, "build-gold")
    with loads.audited(spark, wh, "build_gold") as audit:
        loads.load_silver(spark, read_all_raw(spark, source_dir), wh, AS_OF, audit=audit)
        loads.build_gold(spark, loads.silver_tables(wh), wh, audit)
    return _table_counts(audit, spark, "gold")


def number_fact_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free line keys for the fact in (order date, order number) order."""
    star = build_star(spark, source_dir)
    numbered = keys.assign_surrogate_keys(star.fact_sales, ["order_date", "order_number"], "line_key")
    return numbered.select("line_key", *star.fact_sales.columns)


def publish_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, define the three gold views over it, and count what a read returns."""
    wh = new_warehouse(spark, "views")
    loads.load_silver(spark, read_all_raw(spark, source_dir), wh, AS_OF)
    names = views.publish_gold_views(wh)
    parts = [
        spark.table(q).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(q.split(".")[-1].strip("`")).alias("view_name"), "row_count"
        )
        for q in names
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver and gold, run the fourteen checks and write the report."""
    wh = new_warehouse(spark, "quality")
    raw = read_all_raw(spark, source_dir)
    audit = loads.load_silver(spark, raw, wh, AS_OF)
    audit = loads.build_gold(spark, loads.silver_tables(wh), wh, audit)
    with temporary(spark):
        report = loads.quality_report(raw, loads.silver_tables(wh), loads.gold_tables(wh, audit), AS_OF)
        w = wh.replace("ops", "quality_report", report)
    return wh.read_version(w)


# Checks --------------------------------------------------------------------


def check_cust_id_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_cust_id_primary_key(read_raw(spark, source_dir, "crm_cust_info"))


def check_cust_key_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_cust_key_whitespace(_silver(spark, source_dir, "crm_cust_info"))


def check_prd_id_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_prd_id_primary_key(silver.cleansed_versions(read_raw(spark, source_dir, "crm_prd_info"), AS_OF))


def check_prd_nm_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_prd_nm_whitespace(silver.cleansed_versions(read_raw(spark, source_dir, "crm_prd_info"), AS_OF))


def check_prd_cost_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_prd_cost_non_negative(silver.cleansed_versions(read_raw(spark, source_dir, "crm_prd_info"), AS_OF))


def check_prd_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_prd_date_order(_silver(spark, source_dir, "crm_prd_info"))


def check_bronze_due_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_bronze_due_date(read_raw(spark, source_dir, "crm_sales_details"))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_date_order(_silver(spark, source_dir, "crm_sales_details"))


def check_sales_amount_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_amount_consistency(_silver(spark, source_dir, "crm_sales_details"))


def check_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_birthdate_range(_silver(spark, source_dir, "erp_cust_az12"), AS_OF)


def check_category_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_category_whitespace(_silver(spark, source_dir, "erp_px_cat_g1v2"))


def check_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_key_unique(_customers(spark, source_dir))


def check_product_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_key_unique(_products(spark, source_dir))


def check_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    star = build_star(spark, source_dir)
    fact = freeze(star.fact_sales, "checked-fact")
    return checks.check_fact_orphans(fact, star.dim_customers, star.dim_products)


def check_customer_id_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_id_unique(_customers(spark, source_dir))


def check_product_number_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_number_unique(_products(spark, source_dir))


def profile_silver_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_silver_values(silver.build_silver(read_all_raw(spark, source_dir), AS_OF))


def check_text_length(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_text_length(read_all_raw(spark, source_dir))


def check_bronze_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_bronze_dates(read_raw(spark, source_dir, "crm_sales_details"))


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.duplicate_sales_lines(read_raw(spark, source_dir, "crm_sales_details"))


def country_standardization_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.country_standardization_audit(read_raw(spark, source_dir, "erp_loc_a101"))


def cross_system_key_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.cross_system_key_match(
        _silver(spark, source_dir, "crm_cust_info"),
        {
            "erp_cust_az12": _silver(spark, source_dir, "erp_cust_az12"),
            "erp_loc_a101": _silver(spark, source_dir, "erp_loc_a101"),
        },
    )


# Reports -------------------------------------------------------------------


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    def build() -> DataFrame:
        star = build_star(spark, source_dir)
        return reports.report_customers(star.fact_sales, star.dim_customers)

    return _write_and_read(spark, "report-customers", "gold", "report_customers", build)


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    def build() -> DataFrame:
        star = build_star(spark, source_dir)
        return reports.report_products(star.fact_sales, star.dim_products)

    return _write_and_read(spark, "report-products", "gold", "report_products", build)


def report_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    def build() -> DataFrame:
        star = build_star(spark, source_dir)
        return reports.report_sales_monthly(star.fact_sales)

    return _write_and_read(spark, "report-sales-monthly", "gold", "report_sales_monthly", build).orderBy("month")


def sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    star = build_star(spark, source_dir)
    return reports.sales_by_country_category(star.fact_sales, star.dim_customers, star.dim_products)


def sales_by_product_line_year(spark: SparkSession, source_dir: str) -> DataFrame:
    star = build_star(spark, source_dir)
    return reports.sales_by_product_line_year(star.fact_sales, star.dim_products)


def customer_age_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    star = build_star(spark, source_dir)
    return reports.customer_age_band_sales(star.fact_sales, star.dim_customers, AS_OF)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    star = build_star(spark, source_dir)
    return reports.top_products_per_category(star.fact_sales, star.dim_products)


def new_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    star = build_star(spark, source_dir)
    return reports.new_customers_monthly(star.fact_sales, star.dim_customers)


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    star = build_star(spark, source_dir)
    return reports.customer_retention_cohorts(star.fact_sales, star.dim_customers)


def dimension_coverage_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dimension_coverage_monthly(build_star(spark, source_dir).fact_sales)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipping_lead_times(_silver(spark, source_dir, "crm_sales_details"))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.order_summary(_silver(spark, source_dir, "crm_sales_details"))


def running_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = analytics.order_summary(_silver(spark, source_dir, "crm_sales_details"))
    return analytics.running_customer_totals(orders)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_rfm(_silver(spark, source_dir, "crm_sales_details"), AS_OF)


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_pairs(_silver(spark, source_dir, "crm_sales_details"))


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_monthly(_silver(spark, source_dir, "crm_sales_details"))


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_sales_quantiles(_silver(spark, source_dir, "crm_sales_details"))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_products(_silver(spark, source_dir, "crm_sales_details"))


def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.product_version_history(
        _silver(spark, source_dir, "crm_prd_info"), _silver(spark, source_dir, "erp_px_cat_g1v2")
    )


def sales_at_version_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    versions = product_version_history(spark, source_dir)
    return history.sales_at_version_cost(_silver(spark, source_dir, "crm_sales_details"), versions)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, lines, sales and margin at version cost to date."""
    versions = product_version_history(spark, source_dir)
    return history.customer_lifetime_value(_silver(spark, source_dir, "crm_sales_details"), versions)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of each customer's name, marital status and gender."""
    return history.customer_history(read_raw(spark, source_dir, "crm_cust_info"))


def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.product_cost_changes(read_raw(spark, source_dir, "crm_prd_info"))


def load_sales_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all waiting sales deliveries and report the order months they changed."""
    wh = new_warehouse(spark, "deliveries")
    return deliveries.load_sales_deliveries(spark.read.parquet(table_path(source_dir, "sales_deliveries")), wh, AS_OF)


def reconcile_sales_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, cleansed and gold sales per order month."""
    star = build_star(spark, source_dir)
    return profile.reconcile_sales_layers(star.raw["crm_sales_details"], star.fact_sales, AS_OF)


def profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """How filled, varied and skewed every raw column is, before cleansing."""
    return profile.profile_columns(read_all_raw(spark, source_dir))


def late_arrivals_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late lines per order month, from the delivered sales lines."""
    return analytics.late_arrivals_monthly(spark.read.parquet(table_path(source_dir, "sales_deliveries")))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products classed A, B or C by their share of cleansed sales."""
    return analytics.product_abc_classes(_silver(spark, source_dir, "crm_sales_details"))


# Extract lines -------------------------------------------------------------


def _extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "extract_lines"))


def load_sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse raw extract lines into the bronze sales table (no error limit)
    and quarantine bad lines; returns the loaded rows."""
    loaded, rejected = extract.load_sales_extract(_extract_lines(spark, source_dir), max_errors=None)
    wh = new_warehouse(spark, "sales-extract")
    wh.replace("bronze", "sales_extract_rejects", rejected)
    return wh.read_version(wh.replace("bronze", "sales_extract", loaded))


def sales_extract_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw extract lines that cannot be loaded, written to the quarantine table."""
    _, rejected = extract.load_sales_extract(_extract_lines(spark, source_dir), max_errors=None)
    return _write_and_read(spark, "sales-rejects", "bronze", "sales_extract_rejects", lambda: rejected)


def extract_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good and bad line counts per extract file (headers and empty lines excluded)."""
    return extract.line_counts(extract.judge_lines(_extract_lines(spark, source_dir)))


# Streams -------------------------------------------------------------------


def _stream_source(source_dir: str, name: str, schema) -> StreamSource:
    # A pattern that only the table itself matches, be it one file or a folder of
    # part files: a stream lists the files below what its pattern finds.
    return StreamSource(f"{table_path(source_dir, name)[:-1]}[t]", schema)


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-silver-sales")
    return streams.stream_silver_sales(
        spark, _stream_source(source_dir, "crm_sales_details", BRONZE["crm_sales_details"]),
        f"{base}/silver", f"{base}/checkpoint", AS_OF,
    )


def stream_extract_lines_load(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-extract")
    schema = _extract_lines(spark, source_dir).schema
    loaded, _ = streams.stream_extract_lines_load(
        spark, _stream_source(source_dir, "extract_lines", schema),
        f"{base}/loaded", f"{base}/rejected", f"{base}/checkpoint",
    )
    return loaded


def stream_sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-dedup")
    return streams.stream_sales_dedup(
        spark, _stream_source(source_dir, "crm_sales_details", BRONZE["crm_sales_details"]),
        f"{base}/dedup", f"{base}/checkpoint",
    )


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "stream-monthly")
    return streams.stream_monthly_sales(
        spark, _stream_source(source_dir, "crm_sales_details", BRONZE["crm_sales_details"]),
        wh, f"{wh.root}/_checkpoints/monthly", AS_OF,
    )


def stream_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "stream-quality")
    return streams.stream_quality_counts(
        spark, _stream_source(source_dir, "crm_sales_details", BRONZE["crm_sales_details"]),
        wh, f"{wh.root}/_checkpoints/quality", AS_OF,
    )


def stream_customer_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "stream-customers")
    return streams.stream_customer_latest(
        spark, _stream_source(source_dir, "crm_cust_info", BRONZE["crm_cust_info"]),
        wh, f"{wh.root}/_checkpoints/customers", AS_OF,
    )

