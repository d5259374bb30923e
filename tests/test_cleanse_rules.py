"""Row-level cleansing rules on hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln import functions as kf
from kiln import rules
from kiln.operators import cleanse, quality

# (sales, quantity, price) -> (repaired sales, repaired price, still inconsistent)
MONEY_CASES = [
    ((20, 2, 10), (20, 10, False)),
    ((None, 2, 10), (20, 10, False)),
    ((-20, 2, 10), (20, 10, False)),
    ((25, 2, 10), (20, 10, False)),
    ((20, 2, -10), (20, 10, False)),
    ((30, 2, -10), (20, 15, True)),
    ((25, 2, None), (25, 12, True)),
    ((20, 2, 0), (0, 10, True)),
    ((None, 2, -10), (20, None, True)),
    ((-25, 2, None), (None, -12, True)),
    ((20, 0, None), (20, None, True)),
    ((20, None, 10), (20, 10, True)),
    ((20, -2, 10), (-20, 10, True)),
    ((None, 2, None), (None, None, True)),
]


def test_amount_and_price_repair_use_the_original_row(spark):
    df = spark.createDataFrame([c[0] for c in MONEY_CASES], "s int, q int, p int")
    out = cleanse.repair_sales_money(df, "s", "q", "p").withColumn(
        "bad", quality.amount_inconsistent("s", "q", "p")
    )
    got = [(r.s, r.p, r.bad) for r in out.collect()]
    assert got == [c[1] for c in MONEY_CASES]


def _one(spark, value, expr, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("x")).first().x


@pytest.mark.parametrize(
    "raw,label",
    [(" f ", "Female"), ("Female", "n/a"), ("", "n/a"), (None, "n/a"), ("m", "Male")],
)
def test_crm_gender_codes_only(spark, raw, label):
    assert _one(spark, raw, kf.decode("v", rules.CRM_GENDER)) == label


@pytest.mark.parametrize(
    "raw,label", [("female ", "Female"), ("M", "Male"), ("x", "n/a"), (None, "n/a"), (" MALE", "Male")]
)
def test_erp_gender_codes_and_words(spark, raw, label):
    assert _one(spark, raw, kf.decode("v", rules.ERP_GENDER)) == label


@pytest.mark.parametrize(
    "raw,label",
    [
        (" DE", "Germany"),
        ("de", "Germany"),
        ("USA", "United States"),
        ("  ", "n/a"),
        (None, "n/a"),
        (" France ", "France"),
        ("france", "france"),
        ("\tDE", "\tDE"),
    ],
)
def test_country_standardisation(spark, raw, label):
    assert _one(spark, raw, kf.standardize("v", rules.COUNTRY)) == label


@pytest.mark.parametrize(
    "raw,parts", [("AA-BB-X-1", ("AA_BB", "X-1")), ("AA-B", ("AA_B", "")), (None, (None, None))]
)
def test_split_composite_key_by_position(spark, raw, parts):
    df = spark.createDataFrame([(raw,)], "k string")
    r = cleanse.split_composite_key(df, "k", head="cat").first()
    assert (r.cat, r.k) == parts


@pytest.mark.parametrize(
    "raw,out", [("NASC1", "C1"), ("nasC1", "C1"), ("NASNASC1", "NASC1"), (" NASC1", " NASC1"), (None, None)]
)
def test_strip_prefix_once(spark, raw, out):
    assert _one(spark, raw, kf.strip_prefix("v", "NAS")) == out


def test_remove_hyphens(spark):
    df = spark.createDataFrame([("C-0-1",)], "cid string")
    assert cleanse.remove_chars(df, "cid", "-").first().cid == "C01"


@pytest.mark.parametrize(
    "raw,out",
    [
        (20240229, dt.date(2024, 2, 29)),
        (20600101, dt.date(2060, 1, 1)),
        (0, None),
        (12345, None),
        (None, None),
        (20230231, None),
        (-1234567, None),
    ],
)
def test_int_to_date(spark, raw, out):
    assert _one(spark, raw, kf.int_to_date("v"), "v int") == out


def test_int_to_date_strict_raises_on_impossible_date(spark):
    df = spark.createDataFrame([(20230231,)], "v int")
    with pytest.raises(Exception):
        df.select(kf.int_to_date("v", strict=True)).collect()


def test_future_birth_dates_become_null(spark):
    as_of = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 2),), (dt.date(2025, 1, 1),), (dt.date(1910, 1, 1),), (None,)], "b date"
    )
    got = [r.b for r in cleanse.null_future_dates(df, "b", as_of).collect()]
    assert got == [None, dt.date(2025, 1, 1), dt.date(1910, 1, 1), None]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  a  ",), ("\ta\t",), (" a",), (None,)], "v string")
    got = [r.v for r in cleanse.trim_columns(df, ["v"]).collect()]
    assert got == ["a", "\ta\t", " a", None]


@pytest.mark.parametrize(
    "raw,leading,both", [(" a", True, True), ("a ", False, True), ("  ", False, True), (None, False, False), ("a", False, False)]
)
def test_whitespace_check_sides(spark, raw, leading, both):
    df = spark.createDataFrame([(raw,)], "v string")
    assert quality.check_whitespace(df, ["v"]).count() == int(leading)
    assert quality.check_whitespace(df, ["v"], side="both").count() == int(both)


def test_raw_due_date_check(spark):
    df = spark.createDataFrame([(0,), (12345,), (20500102,), (20500101,), (20230231,), (None,)], "d int")
    got = sorted(
        (r.d for r in quality.check_int_date(df, "d", rules.INT_DATE_MIN, rules.INT_DATE_MAX).collect()),
        key=lambda v: (v is not None, v),
    )
    assert got == [None, 12345, 20500102]


def test_birthdate_range_check(spark):
    df = spark.createDataFrame([(dt.date(1923, 12, 31),), (dt.date(1924, 1, 1),), (None,)], "b date")
    got = [r.b for r in quality.check_date_range(df, "b", rules.BIRTHDATE_MIN, dt.date(2026, 1, 1)).collect()]
    assert got == [dt.date(1923, 12, 31)]


def test_prefer_source_survivorship(spark):
    df = spark.createDataFrame(
        [("Male", "Female"), ("n/a", "Female"), ("n/a", None), ("N/A ", "Male")], "crm string, erp string"
    )
    got = [r.g for r in cleanse.prefer_source(df, "g", ["crm", "erp"]).collect()]
    assert got == ["Male", "Female", "n/a", "Male"]


def test_age_in_whole_years(spark):
    on = F.lit(dt.date(2026, 1, 1))
    df = spark.createDataFrame(
        [(dt.date(2001, 1, 1),), (dt.date(2001, 1, 2),), (dt.date(2000, 2, 29),)], "b date"
    )
    got = [r.a for r in df.select(kf.age_in_years("b", on).alias("a")).collect()]
    assert got == [25, 24, 25]
