"""The operators applied to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.byte_pairs import encode_documents
from ordermill.llm.infill import infill_documents, restore
from ordermill.llm.jaccard_join import similar_documents
from ordermill.llm.language import held_out, identify_languages
from ordermill.llm.mixing import mix_sources
from ordermill.llm.packing import pack_documents
from ordermill.llm.page_text import extract_text
from ordermill.llm.secret_scan import find_secrets
from ordermill.llm.sharding import shard_documents
from ordermill.llm.vector_dedup import near_vectors
from ordermill.llm.vector_search import nearest_vectors
from ordermill.sources.tables import read_table


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which documents are read when small sources are repeated up to twice."""
    return mix_sources(read_table(spark, folder, "documents"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with cosine 0.98 or more, as components."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 40 shards of equal row counts, equal texts together."""
    return shard_documents(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in the documents."""
    return find_secrets(read_table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their five-word shingles, as groups."""
    return similar_documents(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-pair tokens each document has, and checksums of the tokens and of the text decoded from them."""
    docs = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, and checksums of the result and of the text restored from it."""
    return (infill_documents(read_table(spark, folder, "documents"))
            .withColumn("restored_sha256", F.sha2(restore("output", "form"), 256))
            .withColumn("output_sha256", F.sha2("output", 256))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"))
