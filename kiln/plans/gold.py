"""Gold star schema: customer and product dimensions and the sales fact.

Surrogate keys are row positions 1..N computed by
``kiln.operators.keys.assign_surrogate_keys`` (no single-task sort). Build
the fact from the very dimension DataFrames it is keyed to, so its keys
point at the dimension rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators import cleanse, keys, model
from kiln.schemas import GOLD



def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in GOLD[table].fields])


def customers_unkeyed(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """The customer dimension's rows before keys are assigned."""
    joined = model.integrate_sources(
        cust,
        "cst_key",
        [
            model.Source(demo, "cid", {"_erp_bdate": "bdate", "_erp_gen": "gen"}),
            model.Source(loc, "cid", {"_erp_cntry": "cntry"}),
        ],
    ).transform(cleanse.prefer_source, "_gender", ["cst_gndr", "_erp_gen"])
    return cleanse.project_rename(
        joined,
        {
            "customer_id": "cst_id",
            "customer_number": "cst_key",
            "first_name": "cst_firstname",
            "last_name": "cst_lastname",
            "country": "_erp_cntry",
            "marital_status": "cst_marital_status",
            "gender": "_gender",
            "birthdate": "_erp_bdate",
            "create_date": "cst_create_date",
        },
    )


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customer dimension: every silver customer, with ERP birth date and
    country attached and gender taken from CRM unless unknown there.
    Keys follow customer_id."""
    rows = customers_unkeyed(cust, demo, loc)
    keyed = keys.assign_surrogate_keys(rows, ["customer_id"], "customer_key")
    return _conform(keyed, "dim_customers")


def products_unkeyed(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """The current-product dimension's rows before keys are assigned."""
    current = model.lookup_attributes(
        cleanse.current_rows(prd, "prd_end_dt"),
        cat,
        on="cat_id",
        lookup_key="id",
        columns={"_cat": "cat", "_subcat": "subcat", "_maint": "maintenance"},
    )
    return cleanse.project_rename(
        current,
        {
            "product_id": "prd_id",
            "product_number": "prd_key",
            "product_name": "prd_nm",
            "category_id": "cat_id",
            "category": "_cat",
            "subcategory": "_subcat",
            "maintenance": "_maint",
            "cost": "prd_cost",
            "product_line": "prd_line",
            "start_date": "prd_start_dt",
        },
    )


def dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Current-product dimension with category attributes; keys follow
    start date, then product number."""
    rows = products_unkeyed(prd, cat)
    keyed = keys.assign_surrogate_keys(rows, ["start_date", "product_number"], "product_key")
    return _conform(keyed, "dim_products")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, dealt: bool = False) -> DataFrame:
    """Sales lines keyed to both dimensions. Unmatched lines keep NULL keys;
    a natural key held by several dimension rows multiplies the line. ``dealt``
    shares the lines out evenly, for reports that group them right away."""
    keyed = model.lookup_surrogate_keys(
        sales,
        [
            model.KeyLookup(products, "sls_prd_key", "product_number", "product_key"),
            model.KeyLookup(customers, "sls_cust_id", "customer_id", "customer_key", text_key=False),
        ],
        spread_by=["sls_ord_num"],
        dealt=dealt,
    )
    return _conform(
        cleanse.project_rename(
            keyed,
            {
                "order_number": "sls_ord_num",
                "product_key": "product_key",
                "customer_key": "customer_key",
                "order_date": "sls_order_dt",
                "shipping_date": "sls_ship_dt",
                "due_date": "sls_due_dt",
                "sales_amount": "sls_sales",
                "quantity": "sls_quantity",
                "price": "sls_price",
            },
        ),
        "fact_sales",
    )
