"""Scalar column builders used by the recodes and the cohort rules.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.  Text comparisons are exact: case and
spaces count, as in the source registry extract.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern``.

    ``\\z`` anchors at the very end, so a trailing newline does not slip through
    the way it would with ``$``.
    """
    return col(c).rlike(f"^(?:{pattern})\\z")


def digits_to_int(c: str | Column) -> Column:
    """Keep only the digits and read them as an int: ``'90+ years'`` -> 90."""
    return F.regexp_replace(col(c), "[^0-9]", "").try_cast("int")


def lenient_int(c: str | Column, digits: int | None = None) -> Column:
    """Integer of text made only of digits (exactly ``digits`` of them when given), else null."""
    pattern = "[0-9]+" if digits is None else f"[0-9]{{{digits}}}"
    return F.when(full_match(c, pattern), col(c).try_cast("int"))


def flag(c: str | Column, values: Iterable, keep_null: bool = True) -> Column:
    """1 when the value is one of ``values``, else 0.

    With ``keep_null`` a missing input stays missing; otherwise it counts as 0.
    """
    c = col(c)
    hit = F.when(c.isin(list(values)), F.lit(1)).otherwise(F.lit(0))
    if keep_null:
        return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(hit)
    return hit


def map_values(c: str | Column, mapping: Mapping, default=None,
               null_value=None) -> Column:
    """Exact many-to-one recode; unmatched values take ``default``.

    ``default`` may be a literal or a Column (for example the input itself);
    ``null_value`` is what a missing input becomes.
    """
    c = col(c)
    out = F.when(c.isNull(), F.lit(null_value))
    groups: dict = {}
    for src, dst in mapping.items():
        groups.setdefault(dst, []).append(src)
    for dst, srcs in groups.items():
        out = out.when(c.isin(srcs), F.lit(dst))
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def map_prefixes(c: str | Column, rules: Sequence[tuple[str, object]], default) -> Column:
    """First rule whose prefix starts the text wins; missing takes ``default``."""
    c = col(c)
    out = None
    for prefix, value in rules:
        cond = c.startswith(prefix)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default))


def map_suffixes(c: str | Column, rules: Sequence[tuple[str, object]], default) -> Column:
    """First rule whose suffix ends the text wins; missing takes ``default``."""
    c = col(c)
    out = None
    for suffix, value in rules:
        cond = c.endswith(suffix)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default))


def normalize_code(c: str | Column) -> Column:
    """Site code before the first dash, dots as underscores: ``C15.5-...`` -> ``C15_5``."""
    return F.translate(F.substring_index(col(c), "-", 1), ".", "_")


def null_sentinels(c: str | Column, codes: Iterable) -> Column:
    """Unknown-value codes become missing."""
    c = col(c)
    return F.when(~c.isin(list(codes)), c)


def threshold(score: str | Column, cut: float = 0.5) -> Column:
    """Class 1 when the score is strictly above ``cut``."""
    return (col(score) > F.lit(cut)).cast("int")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))
