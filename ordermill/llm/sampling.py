"""Bounded, repeatable samples for fitting models and codebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FINE = 1 << 30


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows and never more, chosen by the hash of ``key``; all rows if there are fewer."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(_FINE)) < int(_FINE * rows / total)).limit(rows)
