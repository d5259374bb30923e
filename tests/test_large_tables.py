"""What keeps a task's share of the work small, however large a table is."""

from __future__ import annotations

import os
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from kiln.operators import keys
from kiln.operators.model import KeyLookup, Source, integrate_sources, latest_per_key, lookup_surrogate_keys
from kiln.operators.quality import check_orphans
from kiln.operators.spread import deal_out
from kiln.plans import reports


@contextmanager
def settings(spark, **values):
    names = {f"spark.sql.{k.replace('__', '.')}": v for k, v in values.items()}
    before = {k: spark.conf.get(k) for k in names}
    try:
        for k, v in names.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("frequent", [7, None])
def test_lines_of_a_frequent_customer_do_not_meet_in_one_task(spark, frequent):
    buyer = F.when(F.col("id") % 2 == 0, F.lit(frequent)).otherwise(F.col("id")).cast("long")
    fact = spark.range(4000).select(F.col("id").alias("line"), buyer.alias("customer"))
    dim = spark.range(0, 4000).select(F.col("id").alias("customer_id"), (F.col("id") + 10).alias("customer_key"))
    with settings(spark, autoBroadcastJoinThreshold="-1", shuffle__partitions="16", adaptive__coalescePartitions__enabled="false"):
        keyed = lookup_surrogate_keys(fact, [KeyLookup(dim, "customer", "customer_id", "customer_key", text_key=False)])
        rows = keyed.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 4000
    assert all(r.customer_key == (None if r.customer is None else r.customer + 10) for r in rows)
    tasks = [r.task for r in rows]
    assert max(map(tasks.count, set(tasks))) < 1000


def test_orphans_are_found_without_shuffling_the_fact(spark):
    fact = spark.createDataFrame([(1, 1), (1, 2), (3, 1), (None, 1), (1, None), (3, 9), (1, 1)], "a long, b long")
    dims = [(spark.createDataFrame([(1,), (1,), (None,)], "a long"), "a"), (spark.createDataFrame([(1,), (9,)], "b long"), "b")]
    found = check_orphans(fact, dims)
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(key, found.collect())) == [(-1, 1), (1, -1), (1, 2), (3, 1), (3, 9)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_keyed_lines_are_dealt_out_before_reports_group_them(spark):
    fact = spark.range(6000).select(F.col("id").alias("line"), (F.col("id") % 3000).alias("customer"))
    dim = spark.range(3000).select(F.col("id").alias("customer_id"), (F.col("id") + 10).alias("customer_key"))
    lookup = [KeyLookup(dim, "customer", "customer_id", "customer_key", text_key=False)]
    keyed = lookup_surrogate_keys(fact.coalesce(1), lookup, dealt=True, rows_per_task=500)
    rows = keyed.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.line, r.customer_key) for r in rows) == [(n, n % 3000 + 10) for n in range(6000)]
    tasks = [r.task for r in rows]
    assert max(map(tasks.count, set(tasks))) < 1000


def test_a_large_table_is_numbered_in_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 100)
    numbered = keys.assign_surrogate_keys(spark.range(2000).select((-F.col("id")).alias("value")), ["value"], "key")
    assert len(numbered.inputFiles()) >= 20
    assert sorted((r.key, r.value) for r in numbered.collect()) == [(n, n - 2000) for n in range(1, 2001)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sold_lines(spark):
    """Three lines an order, of two products, with the lines of an order in one part."""
    lines = spark.range(300).selectExpr(
        "cast(id div 3 as string) AS order_number", "id % 2 AS product_key", "id div 6 AS customer_key",
        "date_add(DATE '2025-01-31', cast(id div 150 as int)) AS order_date", "10 AS sales_amount", "1 AS quantity")
    return deal_out(lines, ["order_number"], 300, 50)


def test_orders_of_a_product_line_are_counted_where_their_lines_are(spark):
    products = spark.createDataFrame([(0, "Road"), (1, "Road")], "product_key long, product_line string")
    with settings(spark, autoBroadcastJoinThreshold="1"):
        found = reports.sales_by_product_line_year(sold_lines(spark), products)
        assert len(re.findall(r"Exchange hashpartitioning\([^)]*(?:order_number|product_key)", plan_of(found))) == 1
        assert [tuple(r) for r in found.collect()] == [("Road", 2025, 3000, 300, 100, 1.0)]


def test_short_dimensions_are_looked_up_without_shuffling_the_fact(spark):
    fact = spark.range(100).select("id", (F.col("id") % 60).alias("customer"))
    dim = spark.range(50).select(F.col("id").alias("customer_id"), (F.col("id") + 10).alias("customer_key"))
    with settings(spark, autoBroadcastJoinThreshold="1"):
        keyed = lookup_surrogate_keys(fact, [KeyLookup(dim, "customer", "customer_id", "customer_key", text_key=False)])
        assert "hashpartitioning" not in plan_of(keyed)
        assert sorted((r.id, r.customer_key) for r in keyed.collect()) == [(n, n % 60 + 10 if n % 60 < 50 else None) for n in range(100)]


def test_customer_records_are_dealt_out_before_they_are_sorted(spark):
    records = spark.range(1000).select((F.col("id") % 10).alias("customer"), F.col("id").alias("day"))
    latest = latest_per_key(records.coalesce(1), ["customer"], "day", rows_per_task=100)
    assert "REPARTITION_BY_NUM" in plan_of(latest).split("WindowGroupLimit")[-1]
    assert sorted((r.customer, r.day) for r in latest.collect()) == [(n, 990 + n) for n in range(10)]


def test_orders_of_a_customer_are_counted_where_their_lines_are(spark):
    customers = spark.range(50).selectExpr("id AS customer_key", "id AS customer_id", "'C' AS customer_number", "'France' AS country")
    found = reports.report_customers(sold_lines(spark), customers)
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*order_number", plan_of(found))) == 1
    assert {(r.orders, r.total_sales) for r in found.collect()} == {(2, 60)}


def test_lines_become_orders_before_a_month_counts_them_twice(spark):
    found = reports.report_sales_monthly(sold_lines(spark))
    assert "HashAggregate" in plan_of(found).split("Expand")[1]
    assert [tuple(r)[1:] for r in found.collect()] == [(1500, 150, 50, 25, None), (1500, 150, 50, 25, 0)]


@pytest.mark.parametrize("rows_per_task, join", [(40, "SortMergeJoin"), (50, "BroadcastHashJoin")])
def test_a_long_source_is_not_held_whole_by_a_task(spark, rows_per_task, join):
    customers = spark.range(60).select(F.col("id").cast("string").alias("number"))
    countries = spark.range(50).select(F.col("id").cast("string").alias("cid"), F.lit("France").alias("cntry"))
    found = integrate_sources(customers, "number", [Source(countries, "cid", {"country": "cntry"})], rows_per_task=rows_per_task)
    assert join in plan_of(found)
    assert sorted((int(r.number), r.country) for r in found.collect()) == [(n, "France" if n < 50 else None) for n in range(60)]
