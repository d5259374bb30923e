"""Declared table schemas of the bronze, silver and gold layers.

All fields are nullable: the warehouse declares no constraints and checks
integrity after loading instead.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def schema(columns: str) -> StructType:
    """A flat, all-nullable schema from ``"name type, name type, ..."``."""
    fields = []
    for part in columns.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)


BRONZE = {
    "crm_cust_info": schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": schema("cid string, bdate date, gen string"),
    "erp_loc_a101": schema("cid string, cntry string"),
    "erp_px_cat_g1v2": schema(
        "id string, cat string, subcat string, maintenance string"
    ),
}

SILVER = {
    "crm_cust_info": schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": schema(
        "cid string, bdate date, gen string, dwh_create_date timestamp_ntz"
    ),
    "erp_loc_a101": schema("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_px_cat_g1v2": schema(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

GOLD = {
    "dim_customers": schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}

# Source tables in load order: three CRM extracts, then three ERP extracts.
SOURCE_TABLES = tuple(BRONZE)

# Every text column of the warehouse tables is limited to this many characters.
TEXT_LIMIT = 50
