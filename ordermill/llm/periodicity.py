"""Stretches of a text that repeat themselves with a fixed period of words, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermill.llm.staging import stage
from ordermill.llm.textcodes import mixed, window_hashes

#: What separates words, as a pattern; these are also the bytes at which ``bytes.split`` cuts.
SPACE = r"[\x20\x09-\x0D]+"
#: Characters of text that are cut at once.
SPAN = 1 << 22


def reach(octave: int, least: int) -> int:
    """Fewest words in a row that equal the word one period later, in a run with a period of this octave."""
    low = 1 << octave
    return low if low >= least else min(max(least - q, q) for q in range(low, 2 * low))


def word_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, equal for equal words of one text, and where each text starts."""
    codes, starts = [], [0]
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").split()
        seen: dict[bytes, int] = {}
        codes.append(np.fromiter(map(seen.setdefault, words, range(starts[-1], starts[-1] + len(words))), np.int32, len(words)))
        starts.append(starts[-1] + len(words))
    return np.concatenate(codes), np.array(starts)


def tiles(texts: list[str], least: int) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """The parts of texts that may hold a run: ``text, octave, boundary, words before the boundary, word codes``.

    For periods from 2^octave to twice that, boundaries stand ``reach`` words
    apart, so that every run has one.  A tile holds what tells how far the
    words around its boundary repeat.  It is left out if neither half of them comes
    back one period later, or if all its words have a shorter period.
    """
    codes, starts = word_codes(texts)
    sizes, octave = np.diff(starts), 0
    spread = mixed(codes.astype(np.uint64) + np.uint64(1))
    while 2 << octave <= sizes.max() >= least:
        low, step = 1 << octave, reach(octave, least)
        half = (step + 1) // 2
        number = np.where(sizes >= max(2 * low, least), -(-(sizes - low) // step), 0)
        text = np.repeat(np.arange(len(sizes)), number)
        at = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * step
        hashes = np.concatenate([window_hashes(spread, half), np.zeros(half + 2 * low, np.uint64)])
        later = sliding_window_view(hashes, low)
        right = starts[text] + at
        left = np.maximum(right - half, 0)
        again = ((later[right + low] == hashes[right, None]) | (later[left + low] == hashes[left, None])).any(axis=1)
        for i, boundary in zip(text[again].tolist(), at[again].tolist()):
            before, middle = min(boundary, step), int(starts[i]) + boundary
            tile = codes[middle - before:min(int(starts[i + 1]), middle + step + 2 * low)]
            next_same = int((tile[1:low] == tile[0]).argmax()) + 1 if low > 1 else 0
            if not next_same or (tile[next_same:] != tile[:-next_same]).any():
                yield i, octave, boundary, before, tile
        octave += 1


def common_prefixes(x: list[int]) -> list[int]:
    """For each place, how many items from there on equal those at the start (the Z-function)."""
    n, out, left, right = len(x), [0] * len(x), 0, 0
    for i in range(1, n):
        size = min(right - i, out[i - left]) if i < right else 0
        while i + size < n and x[i + size] == x[size]:
            size += 1
        out[i] = size
        if i + size > right:
            left, right = i, i + size
    return out


@lru_cache(1 << 16)
def prime_factors(n: int) -> tuple[int, ...]:
    out, p = [], 2
    while p * p <= n:
        if n % p == 0:
            out.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return (*out, n) if n > 1 else tuple(out)


def repeats(octave: int, before: int, codes: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Words around a tile's boundary that equal the word one period later: ``period, first, end``, from the boundary.

    How far they go follows from two Z-functions, one to the right of the
    boundary and one, on reversed words, to the left; both end one ``reach``
    away, where the next boundary takes over.  Periods that are multiples
    of a shorter one are left out.
    """
    low, step, x = 1 << octave, reach(octave, least), codes.tolist()
    right = common_prefixes(x[before:])
    top = min(len(x), before + 2 * low)
    back = x[:top][::-1]
    left = common_prefixes([*back[top - before:], -1, *back])
    for q in range(low, min(2 * low, len(right))):
        if right[q]:
            first, end = left[top + 1 - q] if before else 0, min(right[q], step)
            if first + end >= step and not any(right[q // r] >= q - q // r for r in prime_factors(q)):
                yield q, -first, end


def periodic_runs(docs: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """The runs of every different text: ``text_md5, runs``; texts without a run have no row.

    A run is a stretch of words with a smallest period q, at least ``least`` words and
    two periods long, that no neighbouring word extends.  Each text is cut into
    overlapping tiles for every doubling of the period, and each tile is
    solved on its own, where the text is read.  Only the parts of runs that
    tiles find travel: they meet by text and period, where overlapping
    ones are joined.  ``runs`` is an array of ``start, period, length`` in
    words, by start and period.
    """
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("text_md5")
            for _, part in batch.groupby(batch.body.str.len().cumsum() // SPAN):
                names = part.text_md5.tolist()
                out = [(names[i], q, boundary + first, boundary + end)
                       for i, octave, boundary, before, codes in tiles(part.body.tolist(), least)
                       for q, first, end in repeats(octave, before, codes, least)]
                if out:
                    yield pd.DataFrame(out, columns=["text_md5", "period", "first", "end"])

    pieces = (docs.where(F.col(text).isNotNull()).select(F.md5(F.col(text)).alias("text_md5"), F.col(text).alias("body"))
              .mapInPandas(solve, "text_md5 string, period long, first long, end long"))
    in_order = Window.partitionBy("text_md5", "period").orderBy("first")
    apart = F.col("first") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    length = F.col("end") - F.col("start") + F.col("period")
    return (pieces.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("long"))
            .withColumn("stretch", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("text_md5", "period", "stretch").agg(F.min("first").alias("start"), F.max("end").alias("end"))
            .where(length >= F.greatest(F.lit(least), 2 * F.col("period")))
            .groupBy("text_md5").agg(F.sort_array(F.collect_list(F.struct("start", "period", length.alias("length")))).alias("runs")))


@F.arrow_udf(StringType())
def _first_periods(text: pa.Array, runs: pa.Array) -> pa.Array:
    """The words of a text that no run holds after its first period, joined by one space."""
    out = []
    for body, found in zip(text, runs):
        if not body.is_valid:
            out.append(None)
            continue
        words = body.as_py().encode("utf-8", "surrogatepass").split()
        turns = np.zeros(len(words) + 1, np.int64)
        for run in found.as_py():
            turns[run["start"] + run["period"]] += 1
            turns[run["start"] + run["length"]] -= 1
        out.append(b" ".join(words[i] for i in np.flatnonzero(np.cumsum(turns[:-1]) == 0)).decode("utf-8", "surrogatepass"))
    return pa.array(out, pa.string())


def collapse_runs(docs: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """Every row of ``docs`` with the ``runs`` of its text and the text ``collapsed`` to their first periods.

    For runs see ``periodic_runs``; a word goes if any run holds it after that
    run's first period, and the words left are joined by one space.  A null or empty text
    has no runs and collapses to an empty one; repeated rows give equal rows;
    an empty table gives none.  Columns named ``runs`` or ``collapsed`` are
    replaced.
    """
    found = stage(periodic_runs(docs, text, least).withColumnsRenamed({"runs": "_found", "text_md5": "_md5"}))
    body = F.col(text)
    words = F.trim(F.regexp_replace(F.coalesce(body, F.lit("")), SPACE, " "))
    # a merge join at every size: a broadcast would work for small tables only, and copies of one text are split by its skew handling
    return (docs.drop("runs", "collapsed").join(found.hint("merge"), F.md5(body) == found["_md5"], "left")
            .withColumn("runs", F.coalesce(found["_found"], F.array().cast(found.schema["_found"].dataType)))
            .withColumn("collapsed", F.coalesce(_first_periods(F.when(found["_found"].isNotNull(), body), found["_found"]), words))
            .drop(found["_md5"], found["_found"]))


def describe_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the number of runs, its longest run, and checksums of all runs and of the collapsed text.

    Of several longest runs the first counts, then the one of shorter period;
    ``exponent_milli`` says how often the period fits, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (collapse_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
                    "_longest.length", (-F.col("_longest.period")).alias("period"),
                    F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
