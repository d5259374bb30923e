"""Comparing two full extracts of the same tables, so that later steps handle only what
has changed."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kiln.sources.warehouse import Warehouse


def extract_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store each table's added and removed rows as ``ops.<table>_changes`` and return, per
    table, its rows before and after and how many were added and removed.

    Rows are equal when all columns are, NULL equal to NULL. A row's copies are counted on
    both sides: ``copies`` is how many came (above 0) or went (below 0), so a changed row
    appears as one that went and one that came. Both extracts meet in a single grouping.
    Few rows of an extract are equal, so they are dealt out before they are counted: a
    task then holds one partition's rows, however large the files are."""
    rows = []
    for name, new in after.items():
        old, columns = before[name], new.columns
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        both = old.select(*columns, one.alias("_was"), none.alias("_is")).union(new.select(*columns, none, one))
        counted = both.repartition(*columns).groupBy(*columns).agg(F.sum("_was").alias("_was"), F.sum("_is").alias("_is"))
        more = F.col("_is") - F.col("_was")
        totals = {"was": F.col("_was"), "is": F.col("_is"), "added": F.greatest(more, none), "removed": F.greatest(-more, none)}
        seen = Observation(f"kiln_changes_{name}_{uuid.uuid4().hex[:8]}")
        observed = counted.observe(seen, *[F.sum(c).alias(n) for n, c in totals.items()])
        warehouse.replace("ops", f"{name}_changes", observed.where("_is <> _was").select(*columns, more.alias("copies")))
        rows.append((name, *[int(seen.get[n] or 0) for n in totals]))
    return warehouse.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, added bigint, removed bigint")
