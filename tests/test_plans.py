"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from kiln import runs
from kiln.plans import silver
from kiln.sources.tables import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_cleansing_never_shuffles(spark, small_dir):
    df = silver.silver_crm_sales_details(read_raw(spark, small_dir, "crm_sales_details"))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_python_in_any_gold_plan(spark, small_dir):
    star = runs.build_star(spark, small_dir)
    for df in (star.dim_customers, star.dim_products, star.fact_sales):
        plan = _plan(df)
        assert "Python" not in plan


def test_latest_customer_uses_a_group_limit_before_the_shuffle(spark, small_dir):
    df = silver.silver_crm_cust_info(read_raw(spark, small_dir, "crm_cust_info"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_fact_joins_do_not_shuffle_the_fact_when_dimensions_are_small(spark, small_dir):
    star = runs.build_star(spark, small_dir)
    df = star.fact_sales
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
