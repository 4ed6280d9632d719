"""Mixing sources to target weights by temperature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.staging import stage

#: Rows of a source that are summed in one task.
RUN_ROWS = 20_000
#: Exponents tried at once when the interval is narrowed.
STEPS = 16


def mixture_exponent(shares: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """Largest exponent in [0, 1] whose mixture keeps to the targets; ``shares`` has one row a source, with ``tokens``.

    Weights are token shares to the power of the exponent: 1 keeps the
    proportions, 0 makes all sources equal.  ``min_entropy`` is the least
    entropy of the weights in nats, which falls with the exponent;
    ``max_repeats`` bounds how often the smallest source is read per pass of the
    largest, which also falls with it, and wins if both cannot be met.  The
    interval is cut again and again where the target is crossed, each time with
    one aggregation over the sources.
    """
    known = shares.where("tokens > 0")
    peak, least, total = known.agg(F.max("tokens"), F.min("tokens"), F.sum("tokens")).first()
    if not total or peak == least:
        return 1.0

    def narrowed(meets, rising: bool) -> float:
        """Where ``meets`` turns; rising: it holds from there up, else up to there."""
        low, high = 0.0, 1.0
        for _ in range(7):
            tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
            held = [bool(x) for x in meets(tried)]
            if all(held):
                return low if rising else high
            turn = held.index(rising) if rising in held else len(held) - 1
            if turn == 0:
                return low
            low, high = tried[turn - 1], tried[turn]
        return high if rising else low

    def entropies(tried: list[float]) -> list[float]:
        p = F.col("tokens") / F.lit(peak)
        sums = known.agg(*[F.sum(F.pow(p, a)) for a in tried], *[F.sum(F.pow(p, a) * F.log(p) * a) for a in tried]).first()
        import math
        return [math.log(sums[i]) - sums[i + len(tried)] / sums[i] for i in range(len(tried))]

    exponent = 1.0
    if min_entropy is not None:
        exponent = narrowed(lambda tried: [h >= min_entropy for h in entropies(tried)], rising=False)
    if max_repeats is not None:
        exponent = max(exponent if min_entropy is not None else 0.0,
                       narrowed(lambda tried: [(peak / least) ** (1 - a) <= max_repeats for a in tried], rising=True))
    return exponent


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                max_repeats: float | None = 2.0, min_entropy: float | None = None, block_tokens: int = 1 << 20,
                seed: int = 11, tokens: Column | None = None) -> DataFrame:
    """One row for every time a document is read in the mixture.

    The budget is one whole pass of the source that is read least often, so
    every document is read at least once; smaller sources are repeated up to
    ``max_repeats`` times.  Each pass of a source is a fresh permutation, the
    last one cut where the source's budget ends.  The passes are laid over
    blocks of ``block_tokens`` tokens in which every source has its weight, and
    each block is permuted again.

    Returns ``doc_id, source, pass`` (from 0), ``tokens, block, place`` (order
    in the block) and ``weight`` (of the source).  ``tokens`` defaults to the
    number of words.  Null sources form a source of their own; null and empty
    texts have no tokens and are read once; repeated rows are read as often as
    they occur; an empty table gives no rows.
    """
    count = F.regexp_count(text, F.lit(r"\S+")) if tokens is None else tokens
    rows = stage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                             F.coalesce(count, F.lit(0)).cast("long").alias("tokens"))
                 .withColumn("named", F.col("source").isNotNull())
                 .withColumn("key", F.coalesce(F.col("source").cast("string"), F.lit(""))))
    shares = stage(rows.groupBy("named", "key").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")))
    exponent = mixture_exponent(shares, max_repeats, min_entropy)
    peak = shares.agg(F.max("tokens")).first()[0] or 1
    scale = shares.where("tokens > 0").agg(F.sum(F.pow(F.col("tokens") / peak, exponent))).first()[0] or 1.0
    # the largest source is read once, a source of t tokens (peak / t) ** (1 - exponent) times
    plan = shares.select("named", "key", F.col("tokens").alias("held"),
                         F.ceil(F.col("docs") / RUN_ROWS).alias("runs"),
                         F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / peak, exponent) / scale).otherwise(0.0).alias("weight"),
                         F.when(F.col("tokens") > 0, F.pow(peak / F.col("tokens"), 1 - exponent)).otherwise(1.0).alias("repeats"))
    draw = F.pmod(F.xxhash64("doc_id", "pass", F.lit(seed)), F.lit(1 << 40))
    read = (rows.join(plan, ["named", "key"])
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("repeats") - 1e-9), F.lit(1)).cast("int") - 1)))
            .withColumn("draw", draw)
            .withColumn("run", F.floor(F.col("draw") * F.col("runs") / F.lit(1 << 40))))
    runs = ["named", "key", "pass", "run"]
    order = Window.partitionBy(*runs).orderBy("draw", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (read.groupBy(*runs).agg(F.sum("tokens").alias("t"))
             .withColumn("ahead", F.coalesce(F.sum("t").over(
                 Window.partitionBy("named", "key").orderBy("pass", "run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .drop("t"))
    laid = (read.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0))).join(ahead, runs)
            .withColumn("start", F.col("ahead") + F.col("before"))
            .where((F.col("pass") == 0) | (F.col("start") < F.col("held") * F.col("repeats"))))
    # a source with weight w fills w * block_tokens tokens of each block
    blocks = F.when(F.col("weight") > 0, F.floor(F.col("start") / (F.col("weight") * block_tokens))).otherwise(
        F.floor(F.col("draw") / F.lit(1 << 40) * F.ceil(F.lit(peak * scale / block_tokens)))).cast("long")
    place = Window.partitionBy("block").orderBy(F.xxhash64("doc_id", "pass", F.lit(seed + 1)), "doc_id", "pass")
    return (laid.withColumn("block", blocks).withColumn("place", F.row_number().over(place))
            .select("doc_id", "source", "pass", "tokens", "block", "place", "weight"))
