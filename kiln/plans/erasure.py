"""Erasing the personal data of listed customers from the whole warehouse.

Customers go from the raw tables first; silver and gold are then loaded from what is
left. Their sales lines stay, without a customer. Finally the old versions of all
tables are removed, since these still hold the data. A library must not delete
what it did not write: versions from earlier runs are returned for their owner to remove.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln import functions as kf
from kiln import rules
from kiln.plans import loads
from kiln.schemas import BRONZE, GOLD
from kiln.sources.warehouse import Warehouse
from kiln.sources.workspace import freeze, temporary


@dataclass(frozen=True)
class Erasure:
    """``report``: per raw table its rows before and after, and those affected.
    ``left_over``: folders that still hold the data and were written by earlier runs."""

    report: DataFrame
    left_over: list[str]


def _number(number: Column) -> Column:
    """Customer numbers compare ignoring case and surrounding spaces; blank ones never match."""
    return F.nullif(F.upper(F.trim(number)), F.lit(""))


#: How the ERP tables write a customer number, brought to that of the CRM.
ERP_NUMBERS = {
    "erp_cust_az12": lambda: kf.strip_prefix("cid", rules.ERP_CUSTOMER_PREFIX),
    "erp_loc_a101": lambda: F.translate("cid", "-", ""),
}


def erase_customers(warehouse: Warehouse, listed: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> Erasure:
    """Erase the customers whose ids are in the column ``cst_id`` of ``listed``.

    Removed are customer records with a listed id or with a customer number that such a
    record has, and the ERP rows of these numbers. A table that no listed customer is in
    is not rewritten. Erasing the same customers again affects nothing."""
    spark = listed.sparkSession
    bronze = {name: warehouse.table("bronze", name) for name in BRONZE}
    with temporary(spark):
        ids = freeze(listed.select("cst_id").where("cst_id IS NOT NULL").distinct(), "erased-ids")
        cust = bronze["crm_cust_info"]
        numbers = cust.join(ids, "cst_id", "left_semi").select(_number(F.col("cst_key")).alias("number"))
        numbers = freeze(numbers.where("number IS NOT NULL").distinct(), "erased-numbers")

        def without(rows: DataFrame, number: Column) -> DataFrame:
            return rows.withColumn("number", _number(number)).join(numbers, "number", "left_anti").drop("number")

        left = {"crm_cust_info": without(cust.join(ids, "cst_id", "left_anti"), F.col("cst_key")).select(*cust.columns)}
        left |= {name: without(bronze[name], own()) for name, own in ERP_NUMBERS.items()}
        sales = bronze["crm_sales_details"]
        known = ids.select(F.col("cst_id").alias("sls_cust_id"), F.lit(True).alias("erased"))
        kept_id = F.when(F.col("erased").isNull(), F.col("sls_cust_id")).alias("sls_cust_id")
        left["crm_sales_details"] = sales.join(known, "sls_cust_id", "left").select(*[kept_id if c == "sls_cust_id" else c for c in sales.columns])

        rows, changed = [], []
        for name, after in left.items():
            before = bronze[name].count()
            if name == "crm_sales_details":
                affected = sales.join(ids, F.col("sls_cust_id") == F.col("cst_id"), "left_semi").count()
            else:
                affected = before - after.count()
            if affected:
                warehouse.replace("bronze", name, after, BRONZE[name])
                changed.append(name)
            rows.append((name, before, affected, before if name == "crm_sales_details" else before - affected))
            _clean_rejects(warehouse, name, ids, numbers)
    if changed:
        tables = {name: warehouse.table("bronze", name) for name in BRONZE}
        audit = loads.load_silver(spark, tables, warehouse, as_of, tables=changed)
        loads.build_gold(spark, loads.silver_tables(warehouse), warehouse, audit)
    stored = [("bronze", n) for t in BRONZE for n in (t, f"{t}_rejects")] + [("silver", n) for n in BRONZE] + [("gold", n) for n in GOLD]
    left_over = [version for table in stored for version in warehouse.drop_old_versions(*table)]
    report = spark.createDataFrame(rows, "table_name string, rows_before bigint, affected bigint, rows_after bigint")
    return Erasure(report, left_over)


def _clean_rejects(warehouse: Warehouse, name: str, ids: DataFrame, numbers: DataFrame) -> None:
    """Lines set aside by a load may have any field in any place: a line goes if one of
    its fields is an erased id or number."""
    if not warehouse.exists("bronze", f"{name}_rejects"):
        return
    rejects = warehouse.table("bronze", f"{name}_rejects")
    field = F.explode(F.split(F.translate("line", "\"-", ""), ",")).alias("field")
    erased = numbers.select(F.translate("number", "-", "").alias("number")).union(ids.select(F.col("cst_id").cast("string")))
    fields = rejects.select("line", field).withColumn("number", _number(kf.strip_prefix("field", rules.ERP_CUSTOMER_PREFIX)))
    hits = fields.join(erased, "number", "left_semi").select("line").distinct()
    if not hits.isEmpty():
        warehouse.replace("bronze", f"{name}_rejects", rejects.join(hits, "line", "left_anti").select(*rejects.columns))
