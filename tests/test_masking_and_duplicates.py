"""Masked copies and repeated registrations. All customers and secrets are made up."""

from __future__ import annotations

import hashlib
import hmac
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kiln.functions.masking import keyed_hash, masked_id
from kiln.plans import gold, silver
from kiln.plans.duplicates import duplicate_customers
from kiln.plans.masking import masked_copy, masked_tables
from kiln.schemas import BRONZE
from kiln.sources.tables import read_all_raw, read_raw
from kiln.sources.warehouse import Warehouse
from tests.compare import diff, duckdb_rows, same

SECRET = b"made up for this test"
JOINED_ROWS = """
WITH ids AS (SELECT cst_id, count(*) AS records FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY 1),
numbers AS (SELECT DISTINCT cst_id, upper(rtrim(cst_key, ' ')) AS number FROM crm_cust_info),
az AS (SELECT upper(rtrim(CASE WHEN upper(cid[1:3]) = 'NAS' THEN cid[4:] ELSE cid END, ' ')) AS number FROM erp_cust_az12),
loc AS (SELECT upper(rtrim(replace(cid, '-', ''), ' ')) AS number FROM erp_loc_a101)
SELECT records, (SELECT count(*) FROM crm_sales_details WHERE sls_cust_id = ids.cst_id),
       (SELECT count(*) FROM numbers JOIN az USING (number) WHERE numbers.cst_id = ids.cst_id),
       (SELECT count(*) FROM numbers JOIN loc USING (number) WHERE numbers.cst_id = ids.cst_id)
FROM ids"""


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_replacements_are_keyed_and_never_meet(spark):
    ids = [0, 1, -1, 2**63 - 1, -(2**63), 2**32, *range(100, 3000)]
    made = spark.createDataFrame([(i,) for i in [*ids, None]], "id long").select("id", masked_id(F.col("id"), SECRET), masked_id(F.col("id"), b"other"))
    first = {r[0]: r[1] for r in made.collect()}
    assert first.pop(None) is None and len(set(first.values())) == len(ids)
    assert not any(k == v for k, v in first.items()) and not any(r[1] == r[2] for r in made.where("id IS NOT NULL").collect())
    for secret in (SECRET, b"x" * 100):
        got = spark.createDataFrame([("AW 7é",), (None,)], "t string").select(keyed_hash(F.col("t"), secret)).collect()
        assert [r[0] for r in got] == [hmac.new(secret, "AW 7é".encode(), hashlib.sha256).hexdigest(), None]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_masked_copy_joins_the_same_rows(spark, request, tmp_path, folder):
    source = request.getfixturevalue(folder)
    raw = read_all_raw(spark, source)
    copy = Warehouse(spark, f"{tmp_path}/copy", f"masked_{folder}_")
    counts = rows(masked_copy(raw, copy, SECRET))
    _, want = duckdb_rows(JOINED_ROWS, source)
    assert same([c[1:] for c in counts], want), diff([c[1:] for c in counts], want)
    stored = {name: copy.table("bronze", name) for name in BRONZE}
    assert stored["crm_cust_info"].where("cst_firstname IS NOT NULL OR cst_lastname IS NOT NULL").isEmpty()
    assert stored["erp_cust_az12"].where("month(bdate) <> 1 OR day(bdate) <> 1").isEmpty()
    for name, key in {"crm_cust_info": "cst_key", "erp_cust_az12": "cid", "erp_loc_a101": "cid"}.items():
        assert stored[name].join(raw[name].where(f"{key} <> ''"), key, "left_semi").isEmpty()
    both = [silver.build_silver(t) for t in (raw, stored)]
    joined = [gold.customers_unkeyed(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]).count() for s in both]
    assert joined[0] == joined[1]
    with pytest.raises(ValueError):
        masked_tables(raw, b"")


def near(a: str, b: str) -> bool:
    """At most one inserted, missing or replaced character apart."""
    if len(a) < len(b):
        a, b = b, a
    return a == b or any(a[:i] + a[i + 1 :] in (b, b[:i] + b[i + 1 :] if len(a) == len(b) else b) for i in range(len(a)))


def plain_groups(cust, births):
    by_day, dates, parent = defaultdict(set), defaultdict(set), {}
    for cid, day in births:
        if cid is not None and day is not None:
            dates[cid.rstrip(" ").upper()].add(day)
    for i, key, first, last in cust:
        if None not in (i, key, first, last):
            for day in dates[key.rstrip(" ").upper()]:
                by_day[day].add((i, (first + last).upper().replace(" ", "")))

    def root(i):
        while parent.setdefault(i, i) != i:
            i = parent[i]
        return i

    for people in by_day.values():
        for (i, a), (j, b) in combinations(people, 2):
            if near(a, b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    members = defaultdict(list)
    for i in parent:
        members[root(i)].append(i)
    return [(i, r, len(m)) for r, m in members.items() if len(m) > 1 for i in m]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_duplicate_customers_equal_a_comparison_of_all_pairs(spark, request, folder):
    source = request.getfixturevalue(folder)
    cust, demo = read_raw(spark, source, "crm_cust_info"), silver.silver_erp_cust_az12(read_raw(spark, source, "erp_cust_az12"))
    for cut in (1, 2):  # the same people again, with shortened names
        again = cust.where("cst_id > 0 AND cst_id % 20 = 0")
        cust = cust.union(again.withColumns({"cst_id": -F.col("cst_id") * 2 - cut, "cst_lastname": F.expr(f"left(cst_lastname, length(cst_lastname) - {cut})")}))
    day = demo.where("bdate IS NOT NULL").first().bdate
    names = ["Ann Lee", "ANNLEE", "Anlee", "Annlea", "nnlea", "Lee Ann", "", "b", "ba", "ab", "Zoë", "Zo"]
    made = [(9_000_000 + i, f"dup{i}", n[:2], n[2:], None, None, None) for i, n in enumerate([*names, *names[:2]])]
    cust = cust.union(spark.createDataFrame(made, BRONZE["crm_cust_info"]))
    births = demo.select("cid", "bdate").union(spark.createDataFrame([(m[1].upper() + " ", day) for m in made], "cid string, bdate date"))
    want = plain_groups(rows(cust.select("cst_id", "cst_key", "cst_firstname", "cst_lastname")), rows(births))
    got = rows(duplicate_customers(cust, births))
    assert len(got) > 10 and same(got, want), diff(got, want)
    assert duplicate_customers(cust.limit(0), births).isEmpty()
