"""Documents that share most of their word shingles: Bayesian pruning on MinHash values, then exact checks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.groups import block_pairs, components, map_groups, unite
from ordermill.llm.staging import stage
from ordermill.llm.textcodes import mixed, shingles

#: 30 bands of 5 values: of two texts at similarity 0.8, one pair in 150,000 shares no band.
BANDS, ROWS = 30, 5
HASHES = BANDS * ROWS
#: MinHash values that are compared before pairs are dropped.
STEP = 30


@cache
def _hashing() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(5).integers(0, 1 << 32, (2, HASHES), dtype=np.uint32)
    return (draw[0] | np.uint32(1))[:, None], draw[1][:, None]


def min_hashes(values: np.ndarray) -> np.ndarray:
    """The smallest of every hash function over the shingles."""
    factor, shift = _hashing()
    x = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(least, (factor * x[at:at + 2048] + shift).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band, from its values and its number."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


@cache
def matches_needed(threshold: float, tolerance: float) -> list[int]:
    """For every number of compared steps, the fewest matching values that keep a pair.

    Fewer matches make it less probable than ``tolerance`` that the similarity
    reaches ``threshold``, all similarities being equally likely beforehand.
    Values are kept as one byte, so unequal ones match once in 256.
    """
    s = (np.arange(4000) + 0.5) / 4000
    p = s + (1 - s) / 256
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(p) + (n - m) * np.log1p(-p)
        chance = np.exp(log - log.max(axis=1, keepdims=True))
        reached = chance[:, s >= threshold].sum(1) / chance.sum(1)
        out.append(int(np.argmax(reached >= tolerance)))
    return out


def plausible(a: np.ndarray, b: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """Which pairs of rows of MinHash bytes may still reach the threshold, compared step by step."""
    alive, same = np.arange(len(a)), np.zeros(len(a), int)
    for k, need in enumerate(matches_needed(threshold, tolerance)):
        part = slice(k * STEP, (k + 1) * STEP)
        same = same + (a[alive, part] == b[alive, part]).sum(1)
        keep = same >= need
        alive, same = alive[keep], same[keep]
    out = np.zeros(len(a), bool)
    out[alive] = True
    return out


def _bytes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), HASHES)


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    size = [len(x) for x in sets]
    row = np.repeat(np.arange(len(sets)), size)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, column = row[times[column] > 1], column[times[column] > 1]
    number = np.cumsum(times > 1) - 1
    column = number[column]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (1 << 22) // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    return shared


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8,
                      words: int = 5, tolerance: float = 1e-6, block_rows: int = 512) -> DataFrame:
    """One row per document with its number of links and its group.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold``.  Equal texts are folded
    into one weighted class.  Classes that share a MinHash band are compared:
    MinHash values are read step by step, and a pair is dropped as soon as the
    posterior probability that it reaches the threshold falls below
    ``tolerance``.  Each member of a band's bucket meets the bucket's first
    member; only those that this does not tie meet all others, so a large group
    of copies costs as much as it has members.  The clusters that remain are
    then compared exactly, block by block, over their whole texts.

    Returns ``doc_id, n_links`` (other documents linked directly, equal texts
    included), ``group_id`` (smallest id reachable, itself included), ``kept``
    (``doc_id = group_id``).  Null texts and texts without words link with
    nothing; a text shorter than ``words`` is one shingle; repeated rows are
    separate documents; an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(body, words) for body in batch.text]
            least = [min_hashes(x) if len(x) else None for x in found]
            short = [x if x is None else ((x * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes() for x in least]
            yield pd.DataFrame({"id": batch.id, "k1": batch.k1, "k2": batch.k2, "sig": short,
                                "bands": [x if x is None else band_keys(x) for x in least]})

    marked = stage(rows.select("id", "text", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))
                   .mapInPandas(read, "id long, k1 long, k2 long, sig binary, bands array<long>"))
    classes = stage(marked.where("sig is not null").groupBy("k1", "k2")
                    .agg(F.min("id").alias("rep"), F.count("*").alias("weight"), F.first("sig").alias("sig"),
                         F.first("bands").alias("bands")))
    sigs = classes.select("rep", "sig")
    banded = classes.select("rep", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("rep").alias("first")).where("n > 1").drop("n")
    met = stage(banded.join(firsts, "band").where("rep <> first"))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b[["rep", "first"]].assign(tied=plausible(_bytes(b.sig), _bytes(b.first_sig), threshold, tolerance))

    tied = stage(met.select("rep", "first").distinct().join(sigs, "rep")
                 .join(sigs.select(F.col("rep").alias("first"), F.col("sig").alias("first_sig")), "first")
                 .mapInPandas(check, "rep long, first long, tied boolean"))
    apart = met.join(tied.where("not tied"), ["rep", "first"]).select("band", "rep")
    # members that the first one does not tie meet the rest of their bucket
    asks = apart.groupBy("band").agg(F.count("*").alias("asking"))
    sizes = met.groupBy("band").agg(F.ceil(F.count("*") / (8 * block_rows)).cast("int").alias("blocks"))
    open_ = met.join(asks.join(sizes, "band"), "band")
    own = open_.select("band", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int").alias("block"), "rep",
                       F.lit(False).alias("asks"))
    everywhere = (apart.join(sizes, "band")
                  .select("band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "rep", F.lit(True).alias("asks")))

    def meet(unit: pd.DataFrame) -> pd.DataFrame | None:
        asking, present = np.flatnonzero(unit.asks.to_numpy()), np.flatnonzero(~unit.asks.to_numpy())
        rep = unit.rep.to_numpy()
        sig, root = _bytes(unit.sig), np.arange(len(unit))
        for one in asking:
            other = present[rep[present] != rep[one]]
            other = other[plausible(np.broadcast_to(sig[one], (len(other), HASHES)), sig[other], threshold, tolerance)]
            unite(root, np.full(len(other), one), other)
        hit = root != np.arange(len(unit))
        return pd.DataFrame({"a": rep[hit], "b": rep[root[hit]]}) if hit.any() else None

    rest = map_groups(own.unionByName(everywhere).join(sigs, "rep"), ["band", "block"], meet, "a long, b long")
    clusters = components(tied.where("tied").select(F.col("rep").alias("a"), F.col("first").alias("b")).unionByName(rest))
    members = stage(clusters.withColumnRenamed("node", "rep").join(classes.select("rep", "weight", "k1", "k2"), "rep"))
    # both sides grow with the documents, so neither may be broadcast at any size
    bodies = (members.join(rows.hint("merge").select(F.col("id").alias("rep"), "text", F.xxhash64("text").alias("k1"))
                           .where("text is not null"), ["rep", "k1"]).dropDuplicates(["rep", "k1", "k2"]))

    def compare(unit: pd.DataFrame) -> pd.DataFrame | None:
        sets = [shingles(x, words) for x in unit.text]
        size = np.array([len(x) for x in sets])
        shared = shared_shingles(sets)
        linked = shared >= threshold * (size[:, None] + size - shared) - 1e-6
        side = unit.side.to_numpy()
        if unit.lo.iloc[0] == unit.hi.iloc[0]:
            np.fill_diagonal(linked, False)
        else:
            linked &= side[:, None] != side
        weight, rep, root = unit.weight.to_numpy(), unit.rep.to_numpy(), np.arange(len(unit))
        unite(root, *np.nonzero(np.triu(linked)))
        links = linked @ weight
        hit = links > 0
        return pd.DataFrame({"rep": rep[hit], "links": links[hit], "tied": rep[root[hit]]}) if hit.any() else None

    found = stage(map_groups(block_pairs(bodies.select("component", "rep", "weight", "text"), ["component"], "rep", block_rows),
                             ["component", "lo", "hi"], compare, "rep long, links long, tied long"))
    groups = components(found.select(F.col("rep").alias("a"), F.col("tied").alias("b"))).withColumnRenamed("node", "rep")
    solved = (classes.select("k1", "k2", "rep", "weight")
              .join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left").join(groups, "rep", "left"))
    return (marked.select("id", "k1", "k2").join(solved, ["k1", "k2"], "left")
            .select(F.col("id").alias("doc_id"),
                    F.coalesce(F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "rep", "id").alias("group_id"))
            .withColumn("kept", F.col("doc_id") == F.col("group_id")))
