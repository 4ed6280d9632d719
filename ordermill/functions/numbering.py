"""Dense 1-based numbering of a whole DataFrame in a given order, without one task.

A bare ``row_number() OVER (ORDER BY …)`` moves every row into a single
partition.  Here the rows are range-partitioned and sorted by Spark's
distributed sort, tagged with ``monotonically_increasing_id`` (partition index
in the high bits), and shifted by the row counts of earlier partitions, a
table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import materialize

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column | str], name: str = "rn") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (ties broken by the sort)."""
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the sort: without the hint every row would be shuffled to meet it.
    out = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part", "inner")
    return (out.withColumn(name, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
                           .cast("bigint"))
            .drop("_mid", "_part", "_off"))
