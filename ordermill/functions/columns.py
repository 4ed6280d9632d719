"""Column expressions shared by the jobs.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_only(c: Column | str) -> Column:
    """Every non-digit removed; NULL stays NULL and '' stays ''."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def empty_as_null(c: Column | str) -> Column:
    """'' becomes NULL."""
    c = _col(c)
    return F.when(c != "", c)


def pad_sku(c: Column | str) -> Column:
    """SKU text left-padded with zeros to 12 characters; longer text and NULL stay as they are."""
    c = _col(c)
    return F.when(F.length(c) < 12, F.lpad(c, 12, "0")).otherwise(c)


def text_to_long(c: Column | str) -> Column:
    """Text holding only an optionally signed integer as bigint, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
