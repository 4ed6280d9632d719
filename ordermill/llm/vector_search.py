"""Nearest vectors by inner product with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.groups import map_groups
from ordermill.llm.sampling import bounded_sample
from ordermill.llm.staging import stage
from ordermill.llm.vector_dedup import usable


def centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids of ``points``; fewer if there are fewer distinct points."""
    start = np.unique(points, axis=0)
    centres = start[np.random.default_rng(1).permutation(len(start))[:count]]
    for _ in range(rounds):
        own = nearest(points, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, points[:, d], len(centres)) for d in range(points.shape[1])], 1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(1) - 2 * points @ centres.T).argmin(1)


class MultiIndex:
    """Two codebooks, one for each half of a vector; a cell is a pair of centroids."""

    def __init__(self, sample: np.ndarray, count: int):
        self.half = sample.shape[1] // 2
        self.books = [centroids(x, count) for x in (sample[:, :self.half], sample[:, self.half:])]
        self.width = len(self.books[1])

    def cells(self, x: np.ndarray) -> np.ndarray:
        return nearest(x[:, :self.half], self.books[0]) * self.width + nearest(x[:, self.half:], self.books[1])

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Cells by the summed distance of both halves, nearest first, pairs kept in a heap.

        The distance of a half is its negative inner product, so that the sum
        follows the measure that is searched.
        """
        far = [-(book @ part) for book, part in zip(self.books, (query[:self.half], query[self.half:]))]
        a, b = np.argsort(far[0], kind="stable"), np.argsort(far[1], kind="stable")
        heap = [(far[0][a[0]] + far[1][b[0]], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(a[i]) * self.width + int(b[j])
            if i + 1 < len(a) and j == 0:
                heapq.heappush(heap, (far[0][a[i + 1]] + far[1][b[0]], i + 1, 0))
            if j + 1 < len(b):
                heapq.heappush(heap, (far[0][a[i]] + far[1][b[j + 1]], i, j + 1))


def share_to_visit(index: MultiIndex, sample: np.ndarray, neighbours: int, recall: float, queries: int = 300) -> float:
    """Share of all entries that a query must visit to find ``recall`` of its neighbours, measured on the sample.

    Neighbours in the whole table are at least as near as those in the sample,
    so the measured share errs towards visiting more.
    """
    cell = index.cells(sample)
    sizes = np.bincount(cell, minlength=len(index.books[0]) * index.width)
    need = []
    for q in range(0, len(sample), max(1, len(sample) // queries)):
        score = sample @ sample[q]
        score[q] = -np.inf
        top = np.argpartition(-score, min(neighbours, len(score) - 1))[:neighbours]
        order = np.fromiter(index.walk(sample[q]), int)
        reached = np.empty(len(sizes))
        reached[order] = np.cumsum(sizes[order]) / len(sample)
        need.append(reached[cell[top]])
    return float(np.quantile(np.concatenate(need), recall))


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20, vec_id: str = "vec_id",
                    vector: str = "embedding", count: int = 16, sample_rows: int = 20_000, recall: float = 0.98,
                    block_rows: int = 4096) -> DataFrame:
    """The ``neighbours`` rows with the largest inner product for every row where ``is_query`` holds.

    Codebooks of ``count`` centroids are fitted on at most ``sample_rows``
    vectors; every vector is then indexed.  A query walks the cells until it
    has seen the share of entries that gives ``recall`` on the sample, and the
    entries of those cells are ranked again by their exact inner product.
    Entries below the query's ``neighbours``-th best score in the sample cannot
    be in the result and are dropped where they are scored.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.  Null,
    zero and non-finite vectors, and those of another length than most, take no
    part; rows that repeat an id count once; an empty table gives no rows.
    """
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(usable(F.col("v")) & F.col("id").isNotNull()))
    schema = "query_id long, vec_id long, score double"
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == common["n"])
    drawn = bounded_sample(rows.select("id", "v"), "id", sample_rows).toPandas()
    known, known_id = np.stack(drawn.v.to_numpy()), drawn.id.to_numpy()
    index = MultiIndex(known, count)
    share = share_to_visit(index, known, neighbours, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(cell=index.cells(np.stack(b.v.to_numpy())))

    placed = stage(rows.mapInPandas(place, "id long, v array<double>, asks boolean, cell int"))
    sizes = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}  # count * count rows at most
    enough = max(share * sum(sizes.values()), 50 * neighbours)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for start in range(0, len(b), 256):
                part = b.iloc[start:start + 256]
                score = np.stack(part.v.to_numpy()) @ known.T
                score[part.id.to_numpy()[:, None] == known_id] = -np.inf
                least = (np.partition(score, -neighbours, axis=1)[:, -neighbours] if len(known) > neighbours
                         else np.full(len(part), -np.inf))
                out = []
                for q, v, low in zip(part.id, part.v, least):
                    seen, cells = 0, []
                    for cell in index.walk(v):
                        if cell in sizes:
                            cells.append(cell)
                            seen += sizes[cell]
                            if seen >= enough:
                                break
                    out.append((q, v, low, cells))
                yield pd.DataFrame(out, columns=["id", "v", "low", "cells"])

    asked = (placed.where("asks").select("id", "v").mapInPandas(visit, "id long, v array<double>, low double, cells array<int>")
             .select("id", "v", "low", F.explode("cells").alias("cell")))
    asked = stage(asked)
    blocks = (placed.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("entry_blocks"))
              .join(asked.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("query_blocks")), "cell"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(F.broadcast(blocks), "cell")  # one row for each cell
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("cell", "entry_block", "query_block", "id", "v", "low"))

    units = (dealt(placed.withColumn("low", F.lit(None).cast("double")), "entry_block", "query_block")
             .unionByName(dealt(asked, "query_block", "entry_block")))

    def rank(unit: pd.DataFrame) -> pd.DataFrame | None:
        ask = unit.low.notna().to_numpy()
        x, ids, low = np.stack(unit.v.to_numpy()), unit.id.to_numpy(), unit.low.to_numpy()
        entries, entry_id = x[~ask], ids[~ask]
        if not len(entries):
            return None
        out = []
        for start in range(0, int(ask.sum()), 256):
            rows_ = np.flatnonzero(ask)[start:start + 256]
            score = x[rows_] @ entries.T
            score[ids[rows_][:, None] == entry_id] = -np.inf
            bar = low[rows_]
            if len(entries) > neighbours:
                bar = np.maximum(bar, np.partition(score, -neighbours, axis=1)[:, -neighbours])
            i, j = np.nonzero((score >= (bar - 1e-9 * (1 + np.abs(np.nan_to_num(bar, neginf=0))))[:, None]) & (score > -np.inf))
            out.append(pd.DataFrame({"query_id": ids[rows_][i], "vec_id": entry_id[j],
                                     "score": np.einsum("ij,ij->i", x[rows_][i], entries[j])}))
        return pd.concat(out) if out else None

    found = map_groups(units, ["cell", "entry_block", "query_block"], rank, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
