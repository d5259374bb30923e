"""Parsing raw lines of delivered sales extract files.

Each line is judged on its own, so the job is a narrow transformation over
any number of files: line 1 of every file is its header and is skipped,
empty lines are ignored, one trailing CR is removed, and the line splits at
every comma (quotes are ordinary characters). A line is good when it has
exactly nine fields and every numeric field is empty or an optional minus
sign and digits, optionally padded with spaces, within its type's range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_FIELDS = (
    ("sls_ord_num", "string"),
    ("sls_prd_key", "string"),
    ("sls_cust_id", "bigint"),
    ("sls_order_dt", "int"),
    ("sls_ship_dt", "int"),
    ("sls_due_dt", "int"),
    ("sls_sales", "int"),
    ("sls_quantity", "int"),
    ("sls_price", "int"),
)

INTEGER_TEXT = r"\A *-?[0-9]+ *\z"

_FIELDS = "_kiln_fields"
_OK = "_kiln_ok"


def _body() -> F.Column:
    return F.regexp_replace(F.col("line"), "\r\\z", "")


def _integer_ok(field: F.Column, typ: str) -> F.Column:
    return (field == F.lit("")) | (field.rlike(INTEGER_TEXT) & F.trim(field).try_cast(typ).isNotNull())


def _reason(fields: F.Column) -> F.Column:
    types_ok = _integer_ok(F.get(fields, 2), "bigint") & F.forall(
        F.slice(fields, 4, len(SALES_FIELDS) - 3), lambda f: _integer_ok(f, "int")
    )
    return F.when(F.size(fields) != len(SALES_FIELDS), F.lit("field_count")).when(~types_ok, F.lit("type"))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor empty, with their split fields,
    parsed values and ``reason`` (NULL for good lines, else 'field_count'
    or 'type')."""
    body = _body()
    content = lines.where((F.col("line_no") != 1) & (body != F.lit(""))).withColumn(
        _FIELDS, F.split(body, ",", -1)
    )
    parsed = {}
    for i, (name, typ) in enumerate(SALES_FIELDS):
        raw = F.get(F.col(_FIELDS), i)
        if typ == "string":
            parsed[name] = F.when(raw != F.lit(""), raw)
        else:
            parsed[name] = F.when(raw != F.lit(""), F.trim(raw).try_cast(typ))
    # The reason is computed over a one-element array of the split fields:
    # a filter on it is pushed below this projection, and binding the split
    # once keeps the pushed filter from splitting the line once per field.
    reason = F.get(F.transform(F.array(F.col(_FIELDS)), _reason), 0)
    return content.withColumns(parsed).withColumn("reason", reason)


def good_lines(judged: DataFrame) -> DataFrame:
    """Typed bronze sales rows of the good lines, keyed by file and line."""
    return judged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[F.col(n).cast(t).alias(n) for n, t in SALES_FIELDS]
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, as delivered, with the reason."""
    return judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def files_over_limit(judged: DataFrame, max_errors: int) -> DataFrame:
    """Files with more than ``max_errors`` bad lines and their bad line counts."""
    return (
        judged.groupBy("file_name")
        .agg(F.count_if(F.col("reason").isNotNull()).alias("bad_lines"))
        .where(F.col("bad_lines") > max_errors)
    )


def load_sales_extract(lines: DataFrame, max_errors: int | None = 10) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, rejected lines) of raw extract lines.

    When a file has more than ``max_errors`` bad lines none of its lines are
    loaded; its good lines are then rejected with reason 'file_rejected'.
    ``max_errors=None`` applies no limit.
    """
    judged = judge_lines(lines)
    if max_errors is None:
        return good_lines(judged), rejected_lines(judged)
    failing = files_over_limit(judged, max_errors).select("file_name", F.lit(True).alias("_failed"))
    marked = judged.join(failing, "file_name", "left").withColumn(
        "reason",
        F.when(F.col("reason").isNull() & F.col("_failed"), F.lit("file_rejected")).otherwise(F.col("reason")),
    )
    return good_lines(marked), rejected_lines(marked)


def line_counts(judged: DataFrame) -> DataFrame:
    """Good and bad line counts per file."""
    return judged.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("good_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
    )
