"""Repeatable pseudo-random draws derived from row keys.

A draw depends only on a salt and the row's key, never on partitioning, task
order or retries, so a split or sample is the same after an executor is lost
and can be reproduced in any SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_draw(salt: str | int, *keys: str | Column) -> Column:
    """Uniform draw in (0, 1): ``(h + 0.5) / 2^32``.

    ``h`` is the first 8 hex digits of ``md5('<salt>:<key>[:<key>...]')``.
    """
    parts = [F.lit(str(salt))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    h = F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_POW_32)


def draw_sql(salt: str | int, key_sql: str) -> str:
    """The same draw as SQL text for engines with ``md5`` (DuckDB dialect)."""
    return (f"((('0x' || substr(md5('{salt}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT + 0.5)"
            f" / {TWO_POW_32})")
