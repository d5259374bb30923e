"""Text expressions.

The warehouse compares text the way its source database did: ignoring case
and trailing spaces, but not leading spaces. ``match_key`` builds that
comparison key once so joins, grouping and ordering agree; output values keep
their original spelling.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.rules import UNKNOWN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str, case_sensitive: bool = False) -> Column:
    """Comparison key: trailing spaces removed and, by default, upper-cased."""
    key = F.rtrim(_col(c))
    return key if case_sensitive else F.upper(key)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def has_leading_space(c: Column | str, side: str = "leading") -> Column:
    """True where a value differs from its trimmed form.

    With ``side="leading"`` the comparison ignores trailing spaces, so only a
    value that starts with a space and holds something else fails. With
    ``side="both"`` any leading or trailing space fails. NULL never fails.
    """
    c = _col(c)
    if side == "both":
        return F.coalesce(c != F.trim(c), F.lit(False))
    if side != "leading":
        raise ValueError(f"side must be 'leading' or 'both', not {side!r}")
    return F.coalesce(F.rtrim(c) != F.trim(c), F.lit(False))


def decode(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map trimmed, upper-cased codes to labels; anything else gets ``default``."""
    code = F.upper(F.trim(_col(c)))
    out = None
    for raw, label in mapping.items():
        cond = code == F.lit(raw.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def standardize(c: Column | str, mapping: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Map known aliases (case-insensitive); blank or NULL gives ``blank``;
    any other value passes through trimmed with its case kept."""
    trimmed = F.trim(_col(c))
    key = F.upper(trimmed)
    out = F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(blank))
    for raw, label in mapping.items():
        out = out.when(key == F.lit(raw.upper()), F.lit(label))
    return out.otherwise(trimmed)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (matched in any case); otherwise unchanged."""
    c = _col(c)
    starts = F.upper(F.substr(c, F.lit(1), F.lit(len(prefix)))) == F.lit(prefix.upper())
    return F.when(starts, F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def key_part(c: Column | str, start: int, length: int | None = None) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (1-based); to the end
    when ``length`` is None, and '' when the value is shorter."""
    c = _col(c)
    if length is None:
        return F.substr(c, F.lit(start))
    return F.substr(c, F.lit(start), F.lit(length))
