"""Merging new customer records into the cleansed customer table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln import rules
from kiln.plans import silver
from kiln.schemas import SILVER

# Partition column of a customer table stored in hash buckets of cst_id.
CUSTOMER_BUCKET = "cst_bucket"


def customer_bucket(cst_id: Column, buckets: int) -> Column:
    """The hash bucket (0..buckets-1) an id is stored in."""
    return F.pmod(F.xxhash64(cst_id), F.lit(buckets)).cast("int")


def merge_latest_customers(
    current: DataFrame | None,
    batch: DataFrame,
    as_of: dt.datetime = rules.DEFAULT_AS_OF,
    undated_replaces: bool = True,
) -> DataFrame:
    """Upsert raw customer records into the silver customer table.

    The batch is cleansed as the silver build does (newest record per id).
    A batch record replaces the stored record of its id when its create date
    is later, or when the stored date is NULL (with ``undated_replaces`` off,
    only if its own date is known); new ids are inserted; NULL
    ids are dropped. Merging the same batch again changes nothing. Stored
    rows keep their load stamp; replaced and new rows get ``as_of``.
    """
    incoming = silver.silver_crm_cust_info(batch, as_of)
    if current is None:
        return incoming
    cols = [f.name for f in SILVER["crm_cust_info"].fields]
    old = current.select(*[F.col(c).alias(f"o_{c}") for c in cols])
    new = incoming.select(*[F.col(c).alias(f"n_{c}") for c in cols])
    joined = old.join(new, old["o_cst_id"] == new["n_cst_id"], "full")
    take_new = F.col("o_cst_id").isNull() | (
        F.col("n_cst_id").isNotNull()
        & (
            (F.col("o_cst_create_date").isNull() & (F.lit(undated_replaces) | F.col("n_cst_create_date").isNotNull()))
            | F.coalesce(F.col("n_cst_create_date") > F.col("o_cst_create_date"), F.lit(False))
        )
    )
    # A stored NULL date is replaced, but an identical record is not rewritten.
    same = F.col("o_cst_create_date").isNull() & F.col("n_cst_create_date").isNull() & F.lit(True)
    for c in cols[1:-1]:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    choose_new = take_new & ~F.coalesce(same, F.lit(False))
    return joined.select(
        *[F.when(choose_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in cols]
    )
