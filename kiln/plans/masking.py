"""A copy of the raw tables in which no customer can be recognised.

Analysts and testers can load it like the originals: all joins and sums still work.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln import functions as kf
from kiln import rules
from kiln.functions.masking import keyed_hash, masked_id
from kiln.schemas import BRONZE
from kiln.sources.warehouse import Warehouse

#: Hex digits of a masked customer number: 160 bits, within the width of a text column.
NUMBER_LENGTH = 40


def masked_tables(raw: Mapping[str, DataFrame], secret: bytes) -> dict[str, DataFrame]:
    """The raw tables with customer ids and numbers replaced, names removed and birth
    dates moved to 1 January. NULL stays NULL; whatever names no customer stays as it is.

    Numbers that the warehouse takes for equal, whichever system wrote them, get equal
    replacements. The same secret gives the same replacements on every run."""
    if not secret:
        raise ValueError("masking needs a secret")

    def number(cleansed: Column) -> Column:
        return F.substr(keyed_hash(kf.match_key(cleansed), secret), F.lit(1), F.lit(NUMBER_LENGTH))

    no_name = F.lit(None).cast("string")
    changes = {
        "crm_cust_info": {
            "cst_id": masked_id(F.col("cst_id"), secret),
            "cst_key": number(F.col("cst_key")),
            "cst_firstname": no_name,
            "cst_lastname": no_name,
        },
        "crm_sales_details": {"sls_cust_id": masked_id(F.col("sls_cust_id"), secret)},
        "erp_cust_az12": {"cid": number(kf.strip_prefix("cid", rules.ERP_CUSTOMER_PREFIX)), "bdate": F.trunc("bdate", "year")},
        "erp_loc_a101": {"cid": number(F.translate("cid", "-", ""))},
    }
    return {name: df.withColumns(changes[name]) if name in changes else df for name, df in raw.items()}


def masked_copy(raw: Mapping[str, DataFrame], copy: Warehouse, secret: bytes) -> DataFrame:
    """Write the masked tables as the raw layer of ``copy`` and count, per customer in it,
    the records, sales lines, and ERP rows that still belong together."""
    masked = masked_tables(raw, secret)
    stored = {name: copy.read_version(copy.replace("bronze", name, masked[name], schema)) for name, schema in BRONZE.items()}
    customers = stored["crm_cust_info"].where("cst_id IS NOT NULL")
    sales = stored["crm_sales_details"].groupBy(F.col("sls_cust_id").alias("cst_id")).agg(F.count("*").alias("sales_lines"))
    numbers = customers.select("cst_id", F.col("cst_key").alias("cid")).distinct()
    for name, column in {"erp_cust_az12": "demographics", "erp_loc_a101": "locations"}.items():
        numbers = numbers.join(stored[name].groupBy("cid").agg(F.count("*").alias(column)), "cid", "left")
    matched = numbers.groupBy("cst_id").agg(F.sum("demographics").alias("demographics"), F.sum("locations").alias("locations"))
    counts = customers.groupBy("cst_id").agg(F.count("*").alias("records")).join(sales, "cst_id", "left").join(matched, "cst_id")
    found = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sales_lines", "demographics", "locations")]
    return counts.select(F.col("cst_id").alias("customer_id"), "records", *found)
