"""Dimensional-modelling operators: joins across systems and windows.

Joins compare text keys through ``kiln.functions.match_key`` (case and
trailing spaces ignored). Left outer joins keep every row of the driving
table; repeated right keys multiply rows, as a plain SQL join would.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln import functions as kf
from kiln.operators.ordered import grouped_running_totals
from kiln.operators.spread import ROWS_PER_TASK, deal_out, is_copied, never_copied_if_long

_JOIN_KEY = "_kiln_join_key"


@dataclass(frozen=True)
class Source:
    """One attribute source for ``integrate_sources``.

    ``columns`` maps output names to column names of ``df``.
    """

    df: DataFrame
    key: str
    columns: Mapping[str, str] = field(default_factory=dict)
    case_sensitive: bool = False


def _keyed(src: Source) -> DataFrame:
    return src.df.select(
        kf.match_key(src.key, src.case_sensitive).alias(_JOIN_KEY),
        *[F.col(c).alias(o) for o, c in src.columns.items()],
    )


def integrate_sources(
    master: DataFrame,
    key: str,
    sources: Sequence[Source],
    case_sensitive: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Attach attributes from several systems on one conformed key.

    Unmatched rows get NULLs; duplicate source keys multiply rows. Both sides
    may be large, so Spark (with AQE) picks the join strategy from sizes, but a source
    of more than ``rows_per_task`` rows is never held whole by a task.
    """
    out = master.withColumn(_JOIN_KEY, kf.match_key(key, case_sensitive))
    for src in sources:
        out = out.join(never_copied_if_long(_keyed(src), rows_per_task), on=_JOIN_KEY, how="left")
    return out.drop(_JOIN_KEY)


def lookup_attributes(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    lookup_key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Many-to-one lookup in a reference table.

    Spark broadcasts the lookup side if its measured size is small; a repeated
    lookup key multiplies rows.
    """
    right = _keyed(Source(lookup, lookup_key, columns))
    return (
        df.withColumn(_JOIN_KEY, kf.match_key(on))
        .join(right, on=_JOIN_KEY, how="left")
        .drop(_JOIN_KEY)
    )


@dataclass(frozen=True)
class KeyLookup:
    """Swap a natural key of the fact for a dimension's surrogate key."""

    dim: DataFrame
    fact_key: str
    dim_key: str
    surrogate: str
    text_key: bool = True


#: A key with more than one in so many rows is frequent; its rows go to that many shares.
FREQUENT_SHARE, SHARES = 200, 32


def _frequent_values(df: DataFrame, key: Column) -> list:
    """The values of ``key`` that hold more than one in ``FREQUENT_SHARE`` rows, fewer
    than ``FREQUENT_SHARE`` of them. Spark's sketch keeps no more than the most frequent
    values in a task, however many there are; its counts are near enough for sharing out rows."""
    top = F.call_function("approx_top_k", key, F.lit(FREQUENT_SHARE + 1))
    found = df.agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).first()
    return [t["item"] for t in found["top"] or [] if t["item"] is not None and t["count"] * FREQUENT_SHARE > found["rows"]]


def lookup_surrogate_keys(
    fact: DataFrame,
    lookups: Sequence[KeyLookup],
    spread_by: Sequence[str] | None = None,
    dealt: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join each dimension, narrowed to (natural key, surrogate key).

    Unmatched facts stay with NULL keys. A narrowed dimension of up to
    ``spread.COPIED_ROWS`` rows is copied to every executor, so that the fact needs no
    shuffle. A longer one is sort-merge joined. For that, the rows of a frequent key,
    and those without a key, are dealt into shares, so that no task has to sort
    all of them; the dimension rows of a frequent key are repeated for each share.
    A row's share follows from the columns ``spread_by`` (default: all).

    With ``dealt`` the result comes in parts of about ``rows_per_task`` rows, for readers
    that group it. Rows equal in ``spread_by`` share a part, so that counting distinct
    values of these columns needs no further shuffle.
    """
    out, by = fact, list(spread_by or fact.columns)
    for i, lk in enumerate(lookups):
        jk, share = f"{_JOIN_KEY}_{i}", f"_kiln_share_{i}"
        key_expr = kf.match_key if lk.text_key else F.col
        pairs = lk.dim.select(key_expr(lk.dim_key).alias(jk), F.col(lk.surrogate))
        keyed = out.withColumn(jk, key_expr(lk.fact_key))
        if is_copied(pairs):
            out = keyed.join(F.broadcast(pairs), on=jk, how="left").drop(jk)
            continue
        frequent = _frequent_values(fact, key_expr(lk.fact_key))
        some_share = F.pmod(F.xxhash64(*by), F.lit(SHARES)).cast("int")
        one, every = F.array(F.lit(0)), F.sequence(F.lit(0), F.lit(SHARES - 1))
        pairs = pairs.withColumn(share, F.explode(F.when(F.col(jk).isin(frequent), every).otherwise(one)))
        spread = F.col(jk).isNull() | F.col(jk).isin(frequent)
        keyed = keyed.withColumn(share, F.when(spread, some_share).otherwise(0))
        out = keyed.join(pairs, on=[jk, share], how="left").drop(jk, share)
    return deal_out(out, by, fact.count(), rows_per_task) if dealt else out


def _sort_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: str,
    tie_break: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Keep the whole newest row per key.

    Rows are ranked by ``order_by`` descending with NULLs last, then by the
    ``tie_break`` columns ascending with NULLs first. Spark plans the
    ``row_number() == 1`` filter as a group limit applied before and after
    the shuffle, so a hot key is cut down on the map side. Rows of a large table are
    dealt out first, as each task sorts what it reads.
    """
    df = deal_out(df, df.columns, df.count(), rows_per_task)
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last(), *_sort_cols(tie_break))
    rn = "_kiln_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def derive_end_dates(
    df: DataFrame,
    key: Column,
    start: str,
    end: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """End each version one day before the next version of its key starts.

    Versions are ordered by ``start`` (NULL first), then ``tie_break``; the
    last version's end is NULL. Any delivered end value is replaced. The
    "next version" is found by a range-split scan, so a key with very many
    versions is spread over several tasks instead of one window partition.
    """
    cols = [c for c in df.columns]
    scanned = grouped_running_totals(
        df,
        group=key,
        order_by=[start, *tie_break],
        sums={},
        seq_name="_kiln_version_seq",
        previous={},
        following={"_kiln_next_start": start},
    )
    return scanned.select(
        *[c for c in cols if c != end],
        F.date_sub(F.col("_kiln_next_start").cast("date"), 1).alias(end),
    ).select(*cols)
