"""Column-level building blocks: pure Spark expressions, no Python per row."""

from kiln.functions.amounts import derived_unit_price, repaired_amount
from kiln.functions.dates import age_in_years, as_of_date, as_of_timestamp, int_to_date, month_start
from kiln.functions.text import (
    decode,
    has_leading_space,
    key_part,
    match_key,
    standardize,
    strip_prefix,
    trim_spaces,
)

__all__ = [
    "age_in_years",
    "as_of_date",
    "as_of_timestamp",
    "decode",
    "derived_unit_price",
    "has_leading_space",
    "key_part",
    "int_to_date",
    "match_key",
    "month_start",
    "repaired_amount",
    "standardize",
    "strip_prefix",
    "trim_spaces",
]
