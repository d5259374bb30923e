"""Row-wise cleansing operators.

Every operator here is a narrow transformation: no shuffle, no Python per
row. They take and return DataFrames and compose with ``DataFrame.transform``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln import functions as kf
from kiln.rules import UNKNOWN


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: ``{new_name: source column or expression}``, in order."""
    return df.select(
        *[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()]
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows missing any business key."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.where(cond)


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions only (NULL end)."""
    return df.where(F.col(end_col).isNull())


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces; NULL stays NULL."""
    return df.withColumns({c: kf.trim_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = UNKNOWN) -> DataFrame:
    """Replace a code column by its label (see ``kiln.functions.decode``)."""
    return df.withColumn(col, kf.decode(col, mapping, default))


def standardize_values(df: DataFrame, col: str, mapping: Mapping[str, str], blank: str = UNKNOWN) -> DataFrame:
    """Replace known aliases; blanks become ``blank``; others pass through trimmed."""
    return df.withColumn(col, kf.standardize(col, mapping, blank))


def split_composite_key(
    df: DataFrame, col: str, head: str = "cat_id", tail: str | None = None, head_len: int = 5
) -> DataFrame:
    """Split a positional composite key.

    Characters 1..``head_len`` with '-' turned into '_' become ``head``; the
    separator character after them is dropped; the rest becomes ``tail``
    (default: ``col`` itself), '' when the value is too short.
    """
    tail = tail or col
    return df.withColumns(
        {
            head: F.replace(kf.key_part(col, 1, head_len), F.lit("-"), F.lit("_")),
            tail: kf.key_part(col, head_len + 2),
        }
    )


def strip_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading prefix, matched in any case."""
    return df.withColumn(col, kf.strip_prefix(col, prefix))


def remove_chars(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Delete every occurrence of each character in ``chars``."""
    return df.withColumn(col, F.translate(F.col(col), chars, ""))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column; other values are kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def int_to_date(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """Convert ``yyyyMMdd`` integer columns to dates (see ``kiln.functions.int_to_date``)."""
    return df.withColumns({c: kf.int_to_date(c, strict) for c in cols})


def timestamp_to_date(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the time of day."""
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def null_future_dates(df: DataFrame, col: str, as_of: dt.datetime) -> DataFrame:
    """Dates after the date of ``as_of`` become NULL; today and old dates stay."""
    return df.withColumn(col, F.when(F.col(col) <= kf.as_of_date(as_of), F.col(col)))


def repair_sales_money(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and unit price together, both from the original row."""
    return df.withColumns(
        {
            amount: kf.repaired_amount(amount, qty, price),
            price: kf.derived_unit_price(amount, qty, price),
        }
    )


def prefer_source(df: DataFrame, out: str, cols: Sequence[str], unknown: str = UNKNOWN) -> DataFrame:
    """Survivorship: the first of ``cols`` that is neither NULL nor ``unknown``
    (compared ignoring case and trailing spaces); else the last column; else
    ``unknown``."""
    unknown_key = F.lit(unknown.upper())
    expr = F.coalesce(F.col(cols[-1]), F.lit(unknown))
    for c in reversed(cols[:-1]):
        expr = F.when(F.col(c).isNotNull() & (kf.match_key(c) != unknown_key), F.col(c)).otherwise(expr)
    return df.withColumn(out, expr)


def add_load_timestamp(df: DataFrame, as_of: dt.datetime, col: str = "dwh_create_date") -> DataFrame:
    """Stamp every row with the run's load time."""
    return df.withColumn(col, kf.as_of_timestamp(as_of))
