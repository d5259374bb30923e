"""Silver builds: one cleansing function per raw table.

Each takes the bronze DataFrame and the run's load stamp ``as_of`` and
returns the cleansed DataFrame in the silver schema. Only the customer
(latest row per id) and product (validity end dates) builds shuffle; the
sales lines, the largest table, are cleansed with narrow expressions only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln import functions as kf
from kiln import rules
from kiln.operators import cleanse, model
from kiln.schemas import SILVER


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = SILVER[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def silver_crm_cust_info(df: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """Newest record per customer id, names trimmed, codes decoded.

    Rows without an id are dropped first, so the filter runs below the
    window. Among rows tied on the newest date the row with the smallest
    remaining raw values (NULL first) is kept.
    """
    latest = model.latest_per_key(
        cleanse.drop_null_keys(df, ["cst_id"]),
        keys=["cst_id"],
        order_by="cst_create_date",
        tie_break=["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    )
    return _conform(cleanse.add_load_timestamp(cleansed_customer_records(latest), as_of), "crm_cust_info")


def cleansed_customer_records(df: DataFrame) -> DataFrame:
    """Customer records with trimmed names and decoded codes, whichever are the newest."""
    return (
        df.transform(cleanse.trim_columns, ["cst_firstname", "cst_lastname"])
        .transform(cleanse.decode_codes, "cst_marital_status", rules.MARITAL_STATUS)
        .transform(cleanse.decode_codes, "cst_gndr", rules.CRM_GENDER)
    )


def silver_crm_prd_info(df: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """Product versions with derived validity ends, split key, filled cost.

    End dates are derived first, over the raw key (case and trailing spaces
    ignored) and the raw start timestamp, so versions of a key that moved
    category keep one history per raw key.
    """
    ended = model.derive_end_dates(
        df,
        key=kf.match_key("prd_key"),
        start="prd_start_dt",
        end="prd_end_dt",
        tie_break=["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line"],
    )
    return cleansed_versions(ended, as_of)


def cleansed_versions(df: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """The row-wise part of the product cleansing, in one narrow pass: end dates
    stay as delivered. Enough for checks that do not read them."""
    out = (
        df.transform(cleanse.split_composite_key, "prd_key", head="cat_id")
        .transform(cleanse.fill_nulls, {"prd_cost": 0})
        .transform(cleanse.decode_codes, "prd_line", rules.PRODUCT_LINE)
        .transform(cleanse.timestamp_to_date, ["prd_start_dt"])
        .transform(cleanse.add_load_timestamp, as_of)
    )
    return _conform(out, "crm_prd_info")


def silver_crm_sales_details(df: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """Dates converted, amount and unit price repaired from the original row.

    One ``select``, no shuffle: every row is kept, repeats included.
    """
    return _conform(cleansed_sales_lines(df, as_of), "crm_sales_details")


def cleansed_sales_lines(df: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """The cleansed sales lines with all other columns that ``df`` has."""
    return (
        df.transform(cleanse.int_to_date, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
        .transform(cleanse.repair_sales_money, "sls_sales", "sls_quantity", "sls_price")
        .transform(cleanse.add_load_timestamp, as_of)
    )


def silver_erp_cust_az12(df: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """Customer number prefix stripped, future birth dates nulled, gender decoded."""
    out = (
        df.transform(cleanse.strip_prefix, "cid", rules.ERP_CUSTOMER_PREFIX)
        .transform(cleanse.null_future_dates, "bdate", as_of)
        .transform(cleanse.decode_codes, "gen", rules.ERP_GENDER)
        .transform(cleanse.add_load_timestamp, as_of)
    )
    return _conform(out, "erp_cust_az12")


def silver_erp_loc_a101(df: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """Hyphens removed from customer numbers, countries standardised."""
    out = (
        df.transform(cleanse.remove_chars, "cid", "-")
        .transform(cleanse.standardize_values, "cntry", rules.COUNTRY)
        .transform(cleanse.add_load_timestamp, as_of)
    )
    return _conform(out, "erp_loc_a101")


def silver_erp_px_cat_g1v2(df: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """The category list, unchanged, with the load stamp."""
    return _conform(cleanse.add_load_timestamp(df, as_of), "erp_px_cat_g1v2")


BUILDERS = {
    "crm_cust_info": silver_crm_cust_info,
    "crm_prd_info": silver_crm_prd_info,
    "crm_sales_details": silver_crm_sales_details,
    "erp_cust_az12": silver_erp_cust_az12,
    "erp_loc_a101": silver_erp_loc_a101,
    "erp_px_cat_g1v2": silver_erp_px_cat_g1v2,
}


def build_silver(
    bronze: Mapping[str, DataFrame], as_of: dt.datetime = rules.DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """All six silver DataFrames (lazy) from the six bronze ones."""
    return {name: build(bronze[name], as_of) for name, build in BUILDERS.items()}
