"""Analytic reports over the gold star schema.

Every report aggregates the large fact first (Spark combines partial
aggregates on the map side, so a hot customer or product is cut down before
the shuffle) and joins the small aggregated result to a dimension after.
Windows run only over aggregated results whose size is bounded by the
calendar or by the number of groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln import functions as kf
from kiln import rules
from kiln.operators.spread import copied_if_short


def _sum_long(c: str) -> F.Column:
    return F.sum(F.col(c).cast("long"))


def report_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, sales, quantity and first/last order date per customer row."""
    per_key = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.countDistinct("order_number").alias("orders"),
            _sum_long("sales_amount").alias("total_sales"),
            _sum_long("quantity").alias("total_quantity"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    dim = customers.select("customer_key", "customer_id", "customer_number", "country")
    return per_key.join(dim, on="customer_key", how="left").select(
        "customer_key", "customer_id", "customer_number", "country", "orders",
        "total_sales", "total_quantity", "first_order_date", "last_order_date",
    )


def report_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, sales, quantity and margin per current product row.

    Margin is ``sales_amount - quantity * cost`` summed over rows where all
    three are known. Cost is constant per product row, so it is applied after
    aggregating: sum(sales) - cost * sum(quantity) over the counted rows.
    """
    counted = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    per_key = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.countDistinct("order_number").alias("orders"),
            F.countDistinct("customer_key").alias("customers"),
            _sum_long("sales_amount").alias("total_sales"),
            _sum_long("quantity").alias("total_quantity"),
            F.sum(F.when(counted, F.col("sales_amount").cast("long"))).alias("_m_sales"),
            F.sum(F.when(counted, F.col("quantity").cast("long"))).alias("_m_qty"),
        )
    )
    dim = products.select("product_key", "product_number", "category", "subcategory", "cost")
    margin = F.when(
        F.col("cost").isNotNull() & F.col("_m_sales").isNotNull(),
        F.col("_m_sales") - F.col("_m_qty") * F.col("cost").cast("long"),
    )
    return per_key.join(dim, on="product_key", how="left").select(
        "product_key", "product_number", "category", "subcategory", "cost", "orders",
        "customers", "total_sales", "total_quantity", margin.alias("margin"),
    )


def report_sales_monthly(fact: DataFrame) -> DataFrame:
    """Sales, quantity, orders and customers per month, with the change in
    sales from the previous month present in the output."""
    # Two distinct counts repeat every row they read, so lines become orders first.
    orders = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(kf.month_start("order_date").alias("month"), "order_number", "customer_key")
        .agg(_sum_long("sales_amount").alias("sales"), _sum_long("quantity").alias("quantity"))
    )
    monthly = orders.groupBy("month").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
    )
    # One row per calendar month: a small, bounded table.
    w = Window.orderBy("month")
    return monthly.withColumn(
        "sales_change", F.col("total_sales") - F.lag("total_sales").over(w)
    ).orderBy("month")


def sales_by_country_category(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, quantity and lines by customer country and product category.

    The fact is first reduced to one row per (customer_key, product_key).
    """
    pairs = (
        fact.where(F.col("customer_key").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("customer_key", "product_key")
        .agg(
            _sum_long("sales_amount").alias("s"),
            _sum_long("quantity").alias("q"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    joined = pairs.join(customers.select("customer_key", "country"), "customer_key", "left").join(
        products.select("product_key", "category"), "product_key", "left"
    )
    return joined.groupBy("country", "category").agg(
        F.sum("s").alias("total_sales"), F.sum("q").alias("total_quantity"), F.sum("n").alias("lines")
    )


def sales_by_product_line_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, quantity and orders per product line and order year, with each
    line's share of the year's sales."""
    joined = fact.where(
        F.col("product_key").isNotNull() & F.col("order_date").isNotNull()
    ).join(copied_if_short(products.select("product_key", "product_line")), "product_key", "left")
    grouped = joined.groupBy("product_line", F.year("order_date").cast("int").alias("order_year")).agg(
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.countDistinct("order_number").alias("orders"),
    )
    year_total = F.sum("total_sales").over(Window.partitionBy("order_year"))
    share = F.when(year_total != 0, F.col("total_sales").cast("double") / year_total.cast("double"))
    return grouped.withColumn("share_of_year", share)


def age_band(birth: str, as_of: dt.datetime) -> F.Column:
    """Age band label at the date of ``as_of``; 'unknown' without a birth date."""
    age = kf.age_in_years(birth, kf.as_of_date(as_of))
    expr = F.when(F.col(birth).isNull(), F.lit(rules.AGE_UNKNOWN))
    for label, lo, hi in rules.AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def customer_age_band_sales(
    fact: DataFrame, customers: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Customers, orders and sales by customer age band at the load date.

    Lines become one row per customer and order before they meet the customers."""
    orders = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key", "order_number").agg(_sum_long("sales_amount").alias("sales"))
    joined = orders.join(customers.select("customer_key", "customer_id", "birthdate"), "customer_key", "left")
    return joined.groupBy(age_band("birthdate", as_of).alias("age_band")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_number").alias("orders"),
        F.sum("sales").alias("total_sales"),
    )


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each category, ties kept.

    sales_rank is 1 plus the number of products of the category with larger
    sales; NULL totals rank last. Spark applies the rank limit per group
    before and after the shuffle.
    """
    per_product = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        _sum_long("sales_amount").alias("s"), F.count(F.lit(1)).alias("n")
    )
    named = per_product.join(
        products.select("product_key", "category", "product_number"), "product_key", "left"
    )
    totals = named.groupBy("category", "product_number").agg(F.sum("s").alias("total_sales"))
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last())
    ranked = totals.withColumn("sales_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("sales_rank") <= k)


def _customer_months(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs with at least one order, and the
    customer's first month. Lines shrink to months before they meet the customers."""
    active = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", kf.month_start("order_date").alias("month"))
        .distinct()
        .join(customers.select("customer_key", "customer_id"), "customer_key", "inner")
        .select("customer_id", "month")
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    return active.join(first, "customer_id")


def new_customers_monthly(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month: customers ordering, first-time buyers and returning buyers."""
    return (
        _customer_months(fact, customers)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))
    )


def customer_retention_cohorts(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort ordering again n months later."""
    cm = _customer_months(fact, customers).select(
        F.col("first_month").alias("cohort_month"),
        (
            (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
        ).cast("int").alias("month_offset"),
    )
    grid = cm.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = grid.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return grid.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month: lines, shipped lines, mean and worst days to ship,
    and lines shipped after their due date (silver sales lines)."""
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(kf.month_start("sls_order_dt").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("sls_ship_dt").alias("shipped_lines"),
            F.avg(days).cast("double").alias("avg_ship_days"),
            F.max(days).cast("int").alias("max_ship_days"),
            F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
        )
    )


def dimension_coverage_monthly(fact: DataFrame) -> DataFrame:
    """Per order month, the share of fact rows that reach both dimensions."""
    missing_any = F.col("customer_key").isNull() | F.col("product_key").isNull()
    return (
        fact.groupBy(kf.month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("customer_key").isNull()).alias("missing_customer"),
            F.count_if(F.col("product_key").isNull()).alias("missing_product"),
            F.coalesce(
                F.sum(F.when(missing_any, F.col("sales_amount").cast("long"))), F.lit(0).cast("long")
            ).alias("unmatched_sales"),
            F.count_if(missing_any).alias("_missing"),
        )
        .withColumn("coverage", ((F.col("lines") - F.col("_missing")) / F.col("lines")).cast("double"))
        .drop("_missing")
    )
