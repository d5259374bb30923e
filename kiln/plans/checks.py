"""The warehouse's data-quality checks, bound to its tables.

Each ``check_*`` function returns the offending rows (empty = pass).
``quality_report`` runs the fourteen pass/fail checks and counts their rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln import functions as kf
from kiln import rules
from kiln.operators import quality as q
from kiln.schemas import TEXT_LIMIT


def check_cust_id_primary_key(cust: DataFrame) -> DataFrame:
    """Customer ids that are NULL or occur more than once."""
    return q.check_primary_key(cust, ["cst_id"])


def check_cust_key_whitespace(silver_cust: DataFrame) -> DataFrame:
    """Cleansed customer numbers with leading spaces."""
    return q.check_whitespace(silver_cust, ["cst_key"]).select("cst_key")


def check_prd_id_primary_key(silver_prd: DataFrame) -> DataFrame:
    """Product version ids that are NULL or repeated."""
    return q.check_primary_key(silver_prd, ["prd_id"])


def check_prd_nm_whitespace(silver_prd: DataFrame) -> DataFrame:
    """Cleansed product names with leading spaces."""
    return q.check_whitespace(silver_prd, ["prd_nm"]).select("prd_nm")


def check_prd_cost_non_negative(silver_prd: DataFrame) -> DataFrame:
    """Product versions whose cost is negative or missing."""
    return q.check_non_negative(silver_prd, "prd_cost").select("prd_cost")


def check_prd_date_order(silver_prd: DataFrame) -> DataFrame:
    """Product versions ending before they start."""
    return q.check_date_order(silver_prd, "prd_start_dt", ["prd_end_dt"])


def check_bronze_due_date(raw_sales: DataFrame) -> DataFrame:
    """Raw due dates that cannot be valid yyyyMMdd dates in 1900..2050."""
    return q.check_int_date(raw_sales, "sls_due_dt", rules.INT_DATE_MIN, rules.INT_DATE_MAX)


def check_sales_date_order(silver_sales: DataFrame) -> DataFrame:
    """Sales lines ordered after they were shipped or due."""
    return q.check_date_order(silver_sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_sales_amount_consistency(silver_sales: DataFrame) -> DataFrame:
    """Distinct amount/quantity/price triples that still disagree."""
    return q.check_amount_consistency(silver_sales, "sls_sales", "sls_quantity", "sls_price")


def check_birthdate_range(silver_demo: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """Distinct birth dates before 1924 or after the load date."""
    return q.check_date_range(silver_demo, "bdate", rules.BIRTHDATE_MIN, as_of.date())


def check_category_whitespace(silver_cat: DataFrame) -> DataFrame:
    """Category rows whose category, subcategory or maintenance has leading spaces."""
    return q.check_whitespace(silver_cat, ["cat", "subcat", "maintenance"])


def check_customer_key_unique(dim_customers: DataFrame) -> DataFrame:
    """Customer surrogate keys held by several dimension rows."""
    return q.check_unique_key(dim_customers, ["customer_key"])


def check_product_key_unique(dim_products: DataFrame) -> DataFrame:
    """Product surrogate keys held by several dimension rows."""
    return q.check_unique_key(dim_products, ["product_key"])


def check_fact_orphans(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows reaching no product or no customer row, NULL keys included."""
    return q.check_orphans(fact, [(dim_products, "product_key"), (dim_customers, "customer_key")])


def check_customer_id_unique(dim_customers: DataFrame) -> DataFrame:
    """Customer ids spread over several dimension rows (ERP fan-out)."""
    return q.check_unique_key(dim_customers, ["customer_id"])


def check_product_number_unique(dim_products: DataFrame) -> DataFrame:
    """Product numbers (ignoring case and trailing spaces) on several current rows."""
    return q.check_unique_key(dim_products, ["product_number"], case_sensitive=False)


def table_rules(as_of: dt.datetime = rules.DEFAULT_AS_OF) -> dict[str, q.TableRules]:
    """The pass/fail checks by the table they read, to be counted in one scan each.
    ``check_fact_orphans`` compares tables and stands apart."""
    money = ("sls_sales", "sls_quantity", "sls_price")
    return {
        "bronze.crm_cust_info": q.TableRules(key=("check_cust_id_primary_key", "cst_id")),
        "silver.crm_cust_info": q.TableRules({"check_cust_key_whitespace": q.padded(["cst_key"])}),
        "silver.crm_prd_info": q.TableRules(
            {
                "check_prd_nm_whitespace": q.padded(["prd_nm"]),
                "check_prd_cost_non_negative": q.negative_or_missing("prd_cost"),
                "check_prd_date_order": q.out_of_order("prd_start_dt", ["prd_end_dt"]),
            },
            key=("check_prd_id_primary_key", "prd_id"),
        ),
        "bronze.crm_sales_details": q.TableRules(
            {"check_bronze_due_date": q.int_date_invalid("sls_due_dt", rules.INT_DATE_MIN, rules.INT_DATE_MAX)}
        ),
        "silver.crm_sales_details": q.TableRules(
            {"check_sales_date_order": q.out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])},
            {"check_sales_amount_consistency": F.when(q.amount_inconsistent(*money), F.struct(*money))},
        ),
        "silver.erp_cust_az12": q.TableRules(
            values={"check_birthdate_range": F.when(q.outside("bdate", rules.BIRTHDATE_MIN, as_of.date()), F.col("bdate"))}
        ),
        "silver.erp_px_cat_g1v2": q.TableRules({"check_category_whitespace": q.padded(["cat", "subcat", "maintenance"])}),
        "gold.dim_customers": q.TableRules(key=("check_customer_key_unique", "customer_key"), key_required=False),
        "gold.dim_products": q.TableRules(key=("check_product_key_unique", "product_key"), key_required=False),
    }


# (table, column) pairs of the decoded or standardised code columns.
PROFILED_COLUMNS = (
    ("crm_cust_info", "cst_marital_status"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
)


def profile_silver_values(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct values with row counts of the five code columns."""
    parts = [
        q.profile_values(silver[t], c, table_name=t, column_name=c) for t, c in PROFILED_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "column_name", F.col("value_key").asc_nulls_first())


def check_text_length(raw: Mapping[str, DataFrame], limit: int = TEXT_LIMIT) -> DataFrame:
    """Per raw text column: values longer than ``limit`` code points and the
    longest length; columns within the limit give no row.

    One aggregate per table scans all its text columns at once.
    """
    parts = []
    for table, df in raw.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        aggs = []
        for c in text_cols:
            aggs += [
                F.count_if(F.length(c) > limit).alias(f"o_{c}"),
                F.max(F.length(c)).alias(f"m_{c}"),
            ]
        stats = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"o_{c}").alias("over_limit"),
                        F.col(f"m_{c}").cast("int").alias("max_length"),
                    )
                    for c in text_cols
                ]
            )
        )
        parts.append(stats.select(F.lit(table).alias("table_name"), rows.alias("r")).select("table_name", "r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("over_limit") > 0)


RAW_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_bronze_dates(raw_sales: DataFrame) -> DataFrame:
    """Unusable raw sales dates counted per date column and first reason:
    not_positive, length, out_of_range, not_a_date."""
    unpivoted = raw_sales.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in RAW_DATE_COLUMNS])
        ).alias("d")
    ).select("d.column_name", "d.v")
    v = F.col("v")
    reason = (
        F.when(v <= 0, F.lit("not_positive"))
        .when(F.length(v.cast("string")) != 8, F.lit("length"))
        .when((v < rules.INT_DATE_MIN) | (v > rules.INT_DATE_MAX), F.lit("out_of_range"))
        .when(kf.int_to_date(v).isNull(), F.lit("not_a_date"))
    )
    return (
        unpivoted.where(v.isNotNull())
        .select("column_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("column_name", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def country_standardization_audit(raw_loc: DataFrame) -> DataFrame:
    """Each distinct raw country value, what silver makes of it, and its rows."""
    return raw_loc.groupBy(F.col("cntry").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_value", kf.standardize("raw_value", rules.COUNTRY).alias("standard_value"), "rows"
    )


def cross_system_key_match(
    silver_cust: DataFrame, erp_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile customer numbers between CRM and each ERP table.

    Both sides are reduced to row counts per comparison key, then one full
    outer join per ERP table classifies every key.
    """
    crm = silver_cust.groupBy(kf.match_key("cst_key").alias("k")).agg(F.count(F.lit(1)).alias("c_n"))
    zero = F.lit(0).cast("long")
    parts = []
    for source, erp in erp_tables.items():
        e = erp.groupBy(kf.match_key("cid").alias("k")).agg(F.count(F.lit(1)).alias("e_n"))
        # NULL keys match nothing: the full join keeps them as unmatched rows.
        both = crm.join(e, "k", "full")
        parts.append(
            both.agg(
                F.coalesce(F.sum("c_n"), zero).alias("crm_customers"),
                F.coalesce(F.sum(F.when(F.col("e_n").isNotNull(), F.col("c_n"))), zero).alias("matched"),
                F.coalesce(F.sum(F.when(F.col("e_n").isNull(), F.col("c_n"))), zero).alias("crm_only"),
                F.coalesce(F.sum(F.when(F.col("c_n").isNull(), F.col("e_n"))), zero).alias("erp_orphans"),
                F.coalesce(
                    F.sum(F.when(F.col("k").isNotNull() & (F.col("e_n") > 1), F.col("e_n"))), zero
                ).alias("erp_repeated"),
            ).select(F.lit(source).alias("source"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
