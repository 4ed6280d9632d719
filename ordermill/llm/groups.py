"""Comparing rows inside groups of any size, and joining the links found into components.

A group (a hash bucket, a label, a cluster) may hold a large share of all
rows, so it is never brought together whole.  ``block_pairs`` deals each group
into blocks of bounded size and sends every pair of blocks to one unit of work;
``map_groups`` streams complete units through a Python function.  A unit
reports sums per row and a spanning forest of the links it saw, never the
pairs themselves, so what it emits stays linear in its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.staging import stage


def block_pairs(df: DataFrame, keys: list[str], row: str, block_rows: int) -> DataFrame:
    """Deal every group of two or more rows into units ``(keys, lo, hi)``.

    Each row has its own block ``side`` and is sent to the units of all blocks
    of its group, so any two rows of a group meet: in unit (b, b) if they share
    a block, else in exactly one unit (lo, hi).  Groups of one row are left out.
    """
    sizes = (df.groupBy(*keys).count().where("count > 1")
             .select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    dealt = df.join(sizes, keys).withColumn("side", F.pmod(F.xxhash64(row), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (met.withColumn("lo", F.least("side", "other")).withColumn("hi", F.greatest("side", "other"))
            .drop("blocks", "other"))


def map_groups(df: DataFrame, keys: list[str], work: Callable[[pd.DataFrame], pd.DataFrame | None],
               schema: str) -> DataFrame:
    """Call ``work`` once for every group of equal ``keys``, many groups per task.

    Rows are hashed and sorted by key; a task holds one batch and the group
    being completed.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        last = None

        def finished(parts: list[pd.DataFrame]) -> list[pd.DataFrame]:
            out = work(parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True))
            return [] if out is None or out.empty else [out]

        for batch in batches:
            if batch.empty:
                continue
            columns = [batch[k].to_numpy() for k in keys]
            change = np.zeros(len(batch), bool)
            for c in columns:
                change[1:] |= c[1:] != c[:-1]
            starts = [0, *np.flatnonzero(change), len(batch)]
            out: list[pd.DataFrame] = []
            for a, b in zip(starts, starts[1:]):
                key = tuple(c[a] for c in columns)
                if held and key != last:
                    out += finished(held)
                    held = []
                held.append(batch.iloc[a:b])
                last = key
            held = [x.copy() if x is held[-1] else x for x in held]
            if out:
                yield pd.concat(out, ignore_index=True)
        if held:
            yield from finished(held)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of rows ``a[i]`` and ``b[i]`` in place; every row points at its smallest row."""
    while len(a):
        x, y = root[a], root[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root[:] = up


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Alternates the two star operations: every node hangs its larger
    neighbours, then its smaller ones, below the smallest node it knows.  Each
    round is two aggregations and two joins; the depth of a tree halves.
    """
    now = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))))
        now = stage(small.distinct())
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
