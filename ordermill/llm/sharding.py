"""Shards of equal row counts that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbering import number_rows
from ordermill.llm.staging import stage


def propagate_shards(rows: DataFrame, shards: int, rounds: int = 4, slack: float = 0.05) -> DataFrame:
    """Give ``rows (id, link)`` a ``shard``; rows with the same non-null ``link`` draw each other in.

    Every round, each link's rows want the shard that holds most of them.  A
    shard takes in no more than its quota, ``1 + slack`` times an equal share
    less what stays in it: when more want in, whole links are admitted in the
    order of a hash up to that share.  Links are counted per shard before
    anything is joined, so a link with a third of all rows is a few rows.
    """
    linked = F.col("link").isNotNull()
    now = stage(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")))
    quota = (1 + slack) * now.count() / shards
    for turn in range(rounds):
        votes = now.where(linked).groupBy("link", "shard").agg(F.count("*").alias("n"))
        wants = (votes.groupBy("link").agg(F.max_by("shard", F.struct("n", -F.col("shard"))).alias("want"),
                                           F.count("*").alias("spread")).where("spread > 1").drop("spread"))
        moves = votes.join(wants, "link").where("shard <> want")
        held = now.groupBy("shard").agg(F.count("*").alias("held"))
        leave = moves.groupBy("shard").agg(F.sum("n").alias("leaving"))
        enter = moves.groupBy(F.col("want").alias("shard")).agg(F.sum("n").alias("entering"))
        room = (enter.join(held, "shard", "left").join(leave, "shard", "left")  # one row for each shard
                .select(F.col("shard").alias("want"),
                        ((quota - F.coalesce("held", F.lit(0)) + F.coalesce("leaving", F.lit(0))) / F.col("entering"))
                        .alias("admitted")))
        draw = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(1 << 20)) / F.lit(1 << 20)
        chosen = wants.join(room, "want").where(draw < F.col("admitted")).select("link", "want")
        now = stage(now.join(chosen, "link", "left")
                    .select("id", "link", *[c for c in rows.columns if c not in ("id", "link")],
                            F.coalesce("want", "shard").alias("shard")))
    return now


def even_shards(rows: DataFrame, shards: int, rounds: int = 4) -> DataFrame:
    """``propagate_shards``, then cut to row counts that differ by one at most.

    Rows are numbered shard by shard, each link in the shard that holds most of
    it, and the numbering is cut into equal runs.  Rows without partners stand
    at both ends of a shard, where the cuts fall, so few links are split apart
    from those larger than a shard.  Adds ``shard`` and ``slot`` (gapless from 0
    within the shard).
    """
    placed = propagate_shards(rows, shards, rounds)
    total = placed.count()
    homes = (placed.where("link is not null").groupBy("link", "shard").agg(F.count("*").alias("n"))
             .groupBy("link").agg(F.sum("n").alias("n"), F.max_by("shard", F.struct("n", -F.col("shard"))).alias("home"))
             .where("n > 1").drop("n"))
    placed = (placed.join(homes, "link", "left").withColumn("shard", F.coalesce("home", "shard"))
              .withColumn("edge", F.when(F.col("home").isNotNull(), 1).otherwise(F.pmod(F.xxhash64("id"), F.lit(2)) * 2)))
    at = F.col("_at") - 1
    first = F.ceil(F.col("shard").cast("decimal(20,0)") * F.lit(total) / F.lit(shards)).cast("long")
    return (number_rows(placed, ["shard", "edge", "link", "id"], "_at")
            .withColumn("shard", F.floor(at.cast("decimal(20,0)") * shards / F.lit(max(total, 1))).cast("int"))
            .withColumn("slot", at - first).drop("_at", "home", "edge"))


def shard_documents(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text",
                    link: Column | None = None) -> DataFrame:
    """Deal documents into shards of equal row counts; documents with equal texts go together.

    ``link`` may name another tie, such as a host.  Returns ``doc_id``, ``size``
    (UTF-8 bytes plus 16 of overhead), ``text_crc32``, ``law`` (``rows``),
    ``shard``, ``slot`` and ``grown_shard`` (null: adding a shard moves rows
    everywhere).  Null texts have size 16, no checksum and no ties; repeated rows are dealt
    out like any other; an empty table gives no rows.
    """
    body = F.col(text).cast("binary")
    rows = docs.select(F.col(doc_id).alias("id"), (F.xxhash64(text) if link is None else F.xxhash64(link)).alias("tie"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"), (F.col(text) if link is None else link).isNotNull().alias("tied"))
    rows = rows.select("id", F.when(F.col("tied"), F.col("tie")).alias("link"), "size", "text_crc32")
    return (even_shards(rows, shards)
            .select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
