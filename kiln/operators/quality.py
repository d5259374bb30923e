"""Data-quality checks.

Each check returns the offending data as a DataFrame; an empty result
means the check passes. A comparison with NULL is unknown, so NULLs are
reported only where a check says so.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln import functions as kf
from kiln.sources.workspace import freeze


def _any(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def check_primary_key(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values (NULL as one value) held by several rows, or NULL."""
    null_key = _any([F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where((F.col(count_name) > 1) | null_key)
    )


def check_unique_key(
    df: DataFrame,
    keys: Sequence[str],
    count_name: str = "duplicate_count",
    case_sensitive: bool = True,
) -> DataFrame:
    """Key values held by more than one row, with their row count.

    With ``case_sensitive=False`` text keys are grouped ignoring case and
    trailing spaces and each group shows its smallest spelling.
    """
    if case_sensitive:
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    else:
        grouped = (
            df.groupBy(*[kf.match_key(k).alias(f"_kiln_g{i}") for i, k in enumerate(keys)])
            .agg(*[F.min(k).alias(k) for k in keys], F.count(F.lit(1)).alias(count_name))
            .select(*keys, count_name)
        )
    return grouped.where(F.col(count_name) > 1)


def profile_values(df: DataFrame, col: str, **labels: str) -> DataFrame:
    """Distinct values of a column, grouped ignoring case and trailing
    spaces (NULL its own group): ``value_key``, one stored ``value`` and
    ``rows``. ``labels`` become leading literal columns."""
    return df.groupBy(kf.match_key(col).alias("value_key")).agg(
        F.min(col).alias("value"), F.count(F.lit(1)).alias("rows")
    ).select(*[F.lit(v).alias(k) for k, v in labels.items()], "value_key", "value", "rows")


def check_whitespace(df: DataFrame, cols: Sequence[str], side: str = "leading") -> DataFrame:
    """Rows where any of ``cols`` differs from its trimmed form."""
    return df.where(padded(cols, side))


def padded(cols: Sequence[str], side: str = "leading") -> Column:
    return _any([kf.has_leading_space(c, side) for c in cols])


def negative_or_missing(col: str) -> Column:
    return (F.col(col) < 0) | F.col(col).isNull()


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is negative or NULL; 0 passes."""
    return df.where(negative_or_missing(col))


def out_of_order(earlier: str, later_cols: Sequence[str]) -> Column:
    """True where ``earlier`` is after any of ``later_cols``; equal or NULL passes."""
    return F.coalesce(_any([F.col(earlier) > F.col(c) for c in later_cols]), F.lit(False))


def check_date_order(df: DataFrame, earlier: str, later_cols: Sequence[str]) -> DataFrame:
    """Rows that are ``out_of_order``."""
    return df.where(out_of_order(earlier, later_cols))


def int_date_invalid(c: Column | str, lo: int, hi: int) -> Column:
    """True for raw ``yyyyMMdd`` integers that are not positive, not 8
    characters long, or outside [lo, hi]; NULL for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return (c <= 0) | (F.length(c.cast("string")) != 8) | (c > F.lit(hi)) | (c < F.lit(lo))


def check_int_date(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Raw integer dates that cannot be valid; 0 is shown as NULL."""
    return df.where(int_date_invalid(col, lo, hi)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def amount_inconsistent(amount: str, qty: str, price: str) -> Column:
    """True where amount != qty * price, or any of the three is NULL or not positive."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return F.coalesce(
        (a != q * p) | (a <= 0) | (q <= 0) | (p <= 0), F.lit(False)
    ) | a.isNull() | q.isNull() | p.isNull()


def check_amount_consistency(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct failing (amount, qty, price) triples, sorted with NULLs first."""
    return (
        df.where(amount_inconsistent(amount, qty, price))
        .select(amount, qty, price)
        .distinct()
        .orderBy(*[F.col(c).asc_nulls_first() for c in (amount, qty, price)])
    )


def check_date_range(df: DataFrame, col: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi``; NULL passes."""
    return df.where(outside(col, lo, hi)).select(col).distinct()


def outside(col: str, lo: dt.date, hi: dt.date) -> Column:
    return (F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(hi))


def check_orphans(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Fact rows whose key matches no row of any one dimension, NULL keys included.

    ``dims`` holds (dimension, key column) pairs; the key has the same name
    in fact and dimension. The fact's distinct keys meet the dimension first, and
    those it lacks are stored. They are few as a rule, and as Spark knows the size
    of a stored table, the fact's rows then need no shuffle. ``fact`` is read once
    for each dimension and once more, so it should be a stored table.
    """
    out = fact
    flags = []
    for i, (dim, key) in enumerate(dims):
        flag = f"_kiln_lost{i}"
        held = fact.select(key).where(F.col(key).isNotNull()).distinct()
        lost = freeze(held.join(dim.select(key), key, "left_anti"), f"lost-{key}")
        out = out.join(lost.withColumn(flag, F.lit(True)), on=key, how="left")
        flags.append(F.col(key).isNull() | F.col(flag).isNotNull())
    return out.where(_any(flags)).select(*fact.columns)


@dataclass(frozen=True)
class TableRules:
    """What is counted over one table: ``rows`` flags offending rows, ``values`` gives an
    offending value that counts once however often it occurs (NULL elsewhere). With
    ``key`` the rule of that name counts keys held by several rows, and NULL if it may
    not be missing; ``values`` are then not available."""

    rows: Mapping[str, Column] = field(default_factory=dict)
    values: Mapping[str, Column] = field(default_factory=dict)
    key: tuple[str, str] | None = None
    key_required: bool = True


def count_violations(df: DataFrame, rules: TableRules) -> DataFrame:
    """(check_name, violations) for all rules of a table, from one scan of it."""
    counts = {name: F.count_if(flag) for name, flag in rules.rows.items()}
    if rules.key and rules.values:
        raise ValueError("rules on a key and on distinct values need a scan each")
    if rules.key:
        name, key = rules.key
        groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_kiln_n"), *[c.alias(n) for n, c in counts.items()])
        bad = (F.col("_kiln_n") > 1) | (F.col(key).isNull() if rules.key_required else F.lit(False))
        counts = {n: F.coalesce(F.sum(n), F.lit(0)) for n in counts} | {name: F.count_if(bad)}
        df = groups
    counts |= {name: F.count_distinct(value) for name, value in rules.values.items()}
    totals = df.agg(*[c.alias(n) for n, c in counts.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in counts])
    return totals.select(F.explode(pairs).alias("c")).select("c.*")
