"""Near-duplicate vectors by a subspace pigeonhole join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.groups import block_pairs, components, map_groups, unite
from ordermill.llm.staging import stage

#: Largest number of vector pairs that are verified at once in a task.
PAIRS_AT_ONCE = 100_000


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite parts that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A fixed random rotation: it spreads each difference evenly over all coordinates."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", within: str = "label",
                 cosine: float = 0.98, subspaces: int = 8, block_rows: int = 2048) -> DataFrame:
    """One row per vector with its links, component and whether it stays.

    Unit vectors have cosine ``c`` at squared distance ``2 - 2c``.  Rotated and
    split into subspaces, two vectors that close must, in at least one
    subspace, lie within that subspace's proportional share of the squared
    distance.  Each subspace is range-joined under its share, and the union of
    candidates is verified in double precision.

    Only vectors with equal, non-null ``within`` are compared.  Equal vectors
    are folded into one weighted row first; groups are compared block by block.

    Returns ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable, itself included) and ``kept``.  Null, zero and
    non-finite vectors and those with null ``within`` link with nothing.
    Repeated rows count as separate vectors; an empty table gives no rows.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"),
                          F.col(within).alias("g"))
    fit = usable(F.col("v")) & F.col("g").isNotNull()
    keyed = rows.select("id", F.when(fit, F.xxhash64("g", "v")).alias("k1"),
                        F.when(fit, F.xxhash64(F.lit(1), "v", "g")).alias("k2"), "g", "v")
    classes = stage(keyed.where("k1 is not null").groupBy("k1", "k2")
                    .agg(F.min("id").alias("rep"), F.count("*").alias("weight"), F.first("g").alias("g"),
                         F.first("v").alias("v")).withColumn("dim", F.size("v")))

    def compare(unit: pd.DataFrame) -> pd.DataFrame | None:
        x = np.stack(unit.v.to_numpy()).astype("f8")
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
        side, weight = unit.side.to_numpy(), unit.weight.to_numpy()
        same = unit.lo.iloc[0] == unit.hi.iloc[0]
        left = np.flatnonzero(side == unit.lo.iloc[0])
        right = left if same else np.flatnonzero(side == unit.hi.iloc[0])
        turned = (x @ rotation(x.shape[1])).astype("f4")
        parts = np.array_split(np.arange(x.shape[1]), min(subspaces, x.shape[1]))
        total = 2 - 2 * cosine
        links, root = np.zeros(len(unit), "i8"), np.arange(len(unit))
        for start in range(0, len(left), 256):
            rows_ = left[start:start + 256]
            near = np.zeros((len(rows_), len(right)), bool)
            for part in parts:
                a, b = turned[rows_][:, part], turned[right][:, part]
                apart = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
                near |= apart <= total * len(part) / x.shape[1] + 1e-5  # float rounding never loses a pair
            i, j = np.nonzero(near)
            i, j = rows_[i], right[j]
            if same:
                i, j = i[i < j], j[i < j]
            for at in range(0, len(i), PAIRS_AT_ONCE):
                a, b = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]
                true = np.einsum("ij,ij->i", x[a], x[b]) >= cosine
                a, b = a[true], b[true]
                links += np.bincount(a, weight[b], len(unit)).astype("i8") + np.bincount(b, weight[a], len(unit)).astype("i8")
                unite(root, a, b)
        hit = links > 0
        rep = unit.rep.to_numpy()
        return pd.DataFrame({"rep": rep[hit], "links": links[hit], "tied": rep[root[hit]]}) if hit.any() else None

    units = block_pairs(classes.select("g", "dim", "rep", "weight", "v"), ["g", "dim"], "rep", block_rows)
    found = stage(map_groups(units, ["g", "dim", "lo", "hi"], compare, "rep long, links long, tied long"))
    linked = found.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("rep").alias("a"), F.col("tied").alias("b")))
    solved = (classes.select("k1", "k2", "rep", "weight").join(linked, "rep", "left")
              .join(parts.withColumnRenamed("node", "rep"), "rep", "left"))
    return (keyed.select("id", "k1", "k2").join(solved, ["k1", "k2"], "left")
            .select(F.col("id").alias("vec_id"),
                    F.coalesce(F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "rep", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
