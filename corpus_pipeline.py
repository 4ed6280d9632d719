"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet before the next one starts, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.jaccard_join import similar_documents
from ordermill.llm.language import UNKNOWN, guess_language, held_out, learn_languages
from ordermill.llm.line_dedup import dedup_lines
from ordermill.llm.mixing import mix_sources
from ordermill.llm.packing import pack_documents
from ordermill.llm.staging import stage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised, with that language; null texts and texts without letters go.

    Stops with an error if there are texts, but none to learn a language from.
    """
    model = learn_languages(docs.where(~held_out()))
    if not model.languages and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError("no language can be learned: no document outside the held-out quarter has both a text and a lang value")
    found = guess_language(model, docs.select(COLUMNS))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier document has; those that lose lines and have no word left go."""
    left = dedup_lines(docs.select(COLUMNS))
    emptied = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"[\p{L}\p{N}]")
    return left.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id, or the first without an id.

    Rows that repeat an id are documents of their own: one goes only if its text is like another's.
    """
    # written once, as a row's number may differ each time it is computed
    rows = stage(docs.select(COLUMNS).withColumn("_row", F.monotonically_increasing_id()))
    groups = similar_documents(rows, "_row").select(F.col("doc_id").alias("_row"), "group_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("doc_id", "_row").join(groups, "_row").groupBy("group_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture reads them: small sources up to twice."""
    reads = mix_sources(docs).groupBy("doc_id").agg((F.max("pass") + 1).alias("_reads"))
    return (docs.join(reads, docs.doc_id.eqNullSafe(reads.doc_id)).drop(reads.doc_id)
            .withColumn("_read", F.explode(F.sequence(F.lit(1), F.col("_reads")))).select(COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of at most 2048 tokens; see ``pack_documents``."""
    return pack_documents(docs)


STAGES = [("language", keep_known_languages), ("lines", drop_repeated_lines), ("near duplicates", keep_one_of_each_group),
          ("mixture", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, folder))
    return docs
