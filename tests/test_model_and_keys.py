"""Latest rows, validity intervals, joins and gap-free keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.operators import keys, ordered
from kiln.plans import gold, silver
from kiln.schemas import BRONZE

D = dt.date
T = dt.datetime
AS_OF = dt.datetime(2025, 1, 1)


def test_latest_customer_row_per_id(spark):
    # Names are made up for the test.
    rows = [
        (1, "C1", "Old", "X", "S", "M", D(2020, 1, 1)),
        (1, "C1", "New", "X", "S", "M", D(2021, 1, 1)),
        (1, "C1", "Undated", "X", "S", "M", None),
        (2, "C2", "Only", "X", "S", "M", None),
        (3, "C3", "A", "X", "S", "M", D(2020, 1, 1)),
        (3, "C3", "B", "X", "S", "M", D(2020, 1, 1)),
        (None, "C9", "NoId", "X", "S", "M", D(2022, 1, 1)),
    ]
    df = spark.createDataFrame(rows, BRONZE["crm_cust_info"])
    got = {r.cst_id: r.cst_firstname for r in silver.silver_crm_cust_info(df, AS_OF).collect()}
    assert got == {1: "New", 2: "Only", 3: "A"}


def _products(spark):
    rows = [
        (1, "AA-BB-X1", "P", 10, "M", T(2020, 1, 1), None),
        (2, "AA-BB-X1", "P", 11, "M", T(2021, 1, 1), T(1990, 1, 1)),
        (3, "CC-DD-X1", "P", 12, "R", T(2022, 1, 1), None),
        (4, "AA-BB-X2", "Q", 13, "S", T(2020, 6, 1, 8), None),
        (5, "AA-BB-X2", "Q", None, "T", T(2020, 6, 1, 17), None),
    ]
    return spark.createDataFrame(rows, BRONZE["crm_prd_info"])


def test_product_end_dates_follow_raw_key_and_timestamp(spark):
    out = {r.prd_id: r for r in silver.silver_crm_prd_info(_products(spark), AS_OF).collect()}
    assert out[1].prd_end_dt == D(2020, 12, 31)
    assert out[2].prd_end_dt is None
    assert out[3].prd_end_dt is None
    assert out[4].prd_end_dt == D(2020, 5, 31)  # same-day versions end before they start
    assert out[5].prd_end_dt is None
    assert (out[1].cat_id, out[1].prd_key) == ("AA_BB", "X1")
    assert out[5].prd_cost == 0


def test_product_dimension_keys_and_current_rows(spark):
    prd = silver.silver_crm_prd_info(_products(spark), AS_OF)
    cat = silver.silver_erp_px_cat_g1v2(
        spark.createDataFrame([("AA_BB", "Bikes", "Road", "Yes")], BRONZE["erp_px_cat_g1v2"]), AS_OF
    )
    dim = {r.product_id: r for r in gold.dim_products(prd, cat).collect()}
    assert set(dim) == {2, 3, 5}
    assert dim[5].product_key == 1 and dim[2].product_key == 2 and dim[3].product_key == 3
    assert dim[3].category is None and dim[2].category == "Bikes"


def test_joins_fan_out_and_match_rules(spark):
    # Customer numbers and attributes are made up for the test.
    cust = spark.createDataFrame(
        [
            (1, "C1", "a", "b", "S", "M", D(2020, 1, 1)),
            (2, "C2", "a", "b", "S", "", D(2020, 1, 1)),
            (3, " C3", "a", "b", "S", "", D(2020, 1, 1)),
            (4, "C4", "a", "b", "S", "", D(2020, 1, 1)),
        ],
        BRONZE["crm_cust_info"],
    )
    demo = spark.createDataFrame(
        [("c1 ", D(1980, 1, 1), "F"), ("C2", D(1981, 1, 1), "F"), ("C3", D(1982, 1, 1), "M")],
        BRONZE["erp_cust_az12"],
    )
    loc = spark.createDataFrame([("C-2", "DE"), ("C2", "US"), ("C1", "FR")], BRONZE["erp_loc_a101"])
    s = {
        "crm_cust_info": silver.silver_crm_cust_info(cust, AS_OF),
        "erp_cust_az12": silver.silver_erp_cust_az12(demo, AS_OF),
        "erp_loc_a101": silver.silver_erp_loc_a101(loc, AS_OF),
    }
    dim = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]).collect()
    by_id = {}
    for r in dim:
        by_id.setdefault(r.customer_id, []).append(r)
    assert [r.gender for r in by_id[1]] == ["Male"]          # CRM wins
    assert by_id[1][0].birthdate == D(1980, 1, 1)             # 'C1' matches 'c1 '
    assert sorted(r.country for r in by_id[2]) == ["Germany", "United States"]  # fan-out
    assert {r.gender for r in by_id[2]} == {"Female"}         # ERP fills CRM n/a
    assert by_id[3][0].birthdate is None                      # ' C3' does not match 'C3'
    assert (by_id[4][0].gender, by_id[4][0].country) == ("n/a", None)
    assert sorted(r.customer_key for r in dim) == list(range(1, len(dim) + 1))


def _random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rnd.random() < 0.35  # a third of the rows share one sort key
        rows.append(
            (
                None if rnd.random() < 0.05 else (D(2024, 1, 1) if hot else D(2020, 1, 1) + dt.timedelta(rnd.randrange(400))),
                None if rnd.random() < 0.05 else ("K" if hot else f"K{rnd.randrange(50)}"),
                rnd.randrange(3),
            )
        )
    rows += rows[:20]  # exact copies
    return rows


@pytest.mark.parametrize("buckets", [1, 3, 16])
@pytest.mark.parametrize("input_partitions", [1, 7])
def test_keys_equal_a_global_row_number(spark, buckets, input_partitions):
    df = spark.createDataFrame(_random_rows(7, 600), "d date, k string, v int").repartition(input_partitions)
    got = keys.assign_surrogate_keys(df, ["d", "k"], "key", buckets=buckets)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in ("d", "k", "v")])
    expected = df.withColumn("key", F.row_number().over(w).cast("long"))
    assert sorted(map(tuple, got.select("key", "d", "k", "v").collect()), key=str) == sorted(
        map(tuple, expected.select("key", "d", "k", "v").collect()), key=str
    )


def test_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "d date, k string")
    assert keys.assign_surrogate_keys(df, ["d"], "key").count() == 0


def test_prefix_sums_match_brute_force(spark):
    rows = [(v,) for v in [5, 1, 1, 3, 9, 9, 9, 2]]
    df = spark.createDataFrame(rows, "v int").groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    out = ordered.prefix_sums(df, [F.col("v").asc()], "n", "before", "total", buckets=3)
    got = {r.v: (r.before, r.total) for r in out.collect()}
    assert got == {1: (0, 8), 2: (2, 8), 3: (3, 8), 5: (4, 8), 9: (5, 8)}


@pytest.mark.parametrize("buckets", [1, 4, 13])
def test_grouped_running_totals_match_a_window_with_a_hot_group(spark, buckets):
    rnd = random.Random(3)
    rows = []
    for i in range(500):
        cust = 1 if rnd.random() < 0.4 else rnd.randrange(2, 30)  # customer 1 is hot
        rows.append((cust, f"O{i:04d}", D(2024, 1, 1) + dt.timedelta(rnd.randrange(60)),
                     None if rnd.random() < 0.1 else rnd.randrange(100)))
    df = spark.createDataFrame(rows, "c int, o string, d date, s int").repartition(5)
    got = ordered.grouped_running_totals(
        df, "c", ["d", "o"], {"run": "s"}, "seq", {"prev": "d"}, buckets=buckets
    )
    w = Window.partitionBy("c").orderBy("d", "o")
    expected = df.select(
        "c", "o", "d", "s",
        F.row_number().over(w).alias("seq"),
        F.sum(F.coalesce("s", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.lag("d").over(w).alias("prev"),
    )
    cols = ["c", "o", "d", "s", "seq", "run", "prev"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, expected.select(cols).collect()))


def test_running_totals_split_a_group_of_exact_copies(spark):
    # 300 identical rows of one customer plus a few others: the copies must
    # not all land in one range, and the totals must still match a window.
    rows = [(1, "O1", D(2024, 1, 1), 5)] * 300 + [(2, f"O{i}", D(2024, 1, i + 1), i) for i in range(10)]
    df = spark.createDataFrame(rows, "c int, o string, d date, s int").repartition(3)
    got = ordered.grouped_running_totals(df, "c", ["d", "o"], {"run": "s"}, "seq", {"prev": "d"}, buckets=4)
    hot = got.where("c = 1")
    assert sorted(r.seq for r in hot.collect()) == list(range(1, 301))
    assert sorted(r.run for r in hot.collect()) == [5 * i for i in range(1, 301)]
    assert hot.where("seq > 1 AND prev IS NULL").count() == 0

    # The copies' output comes from more than one task.
    spread = hot.select(F.spark_partition_id().alias("pid")).distinct().count()
    assert spread > 1


def test_prefix_sums_split_equal_order_values(spark):
    rows = [(7, 1)] * 200 + [(3, 2), (9, 4)]
    df = spark.createDataFrame(rows, "v int, w int").repartition(2)
    out = ordered.prefix_sums(df, [F.col("v").asc()], "w", "before", "total", buckets=4)
    sevens = sorted(r.before for r in out.where("v = 7").collect())
    assert sevens == [2 + i for i in range(200)]
    assert {r.before for r in out.where("v = 9").collect()} == {202}
    assert {r.total for r in out.collect()} == {206}


def test_end_dates_with_a_hot_key_and_a_null_key(spark):
    rows = [(i, "HOT", T(2020, 1, 1) + dt.timedelta(days=i)) for i in range(300)]
    rows += [(1000 + i, None, T(2021, 1, 1) + dt.timedelta(days=i)) for i in range(5)]
    rows += [(2000, "x", None), (2001, "x", T(2022, 1, 1))]
    df = spark.createDataFrame(rows, "id int, k string, s timestamp_ntz").withColumn("e", F.lit(None).cast("date"))
    from kiln.operators.model import derive_end_dates

    got = {r.id: r.e for r in derive_end_dates(df, F.col("k"), "s", "e", ["id"]).collect()}
    assert got[0] == D(2020, 1, 1) and got[298] == D(2020, 1, 1) + dt.timedelta(days=298) and got[299] is None
    assert got[1000] == D(2021, 1, 1) and got[1004] is None
    assert got[2000] == D(2021, 12, 31) and got[2001] is None
