"""Queries that run the operators on the full tables of a corpus directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from voltmart.llm.jaccard import jaccard_components
from voltmart.llm.language import (
    document_evidence,
    identify_languages,
    page_evidence,
    train_text_model,
)
from voltmart.llm.lines import dedup_lines
from voltmart.llm.mixing import assign_cyclic_weights, plan_mix
from voltmart.llm.packing import pack_documents
from voltmart.llm.search import quantise, top_inner_products
from voltmart.llm.token_files import read_token_files, write_token_files
from voltmart.llm.tokenizer import SharedTokenizer
from voltmart.scratch import ScratchDir
from voltmart.storage import join_path


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))


def plan_production_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with source weights 5, 2, 1 and at most two copies per document."""
    return plan_mix(
        documents, assign_cyclic_weights(documents, (5, 2, 1)), share=1.5, max_repeats=2
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard_components(
        read_table(spark, sf_dir, "documents"), shingle_words=3, threshold=0.9
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    documents = read_table(spark, sf_dir, "documents")
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", *page_evidence(col("html"), col("url"))
    )
    evidence = documents.select("doc_id", *document_evidence()).unionByName(
        pages, allowMissingColumns=True
    )
    return identify_languages(
        evidence, train_text_model(documents), ["doc_id", "page_id"]
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, sf_dir, "documents"), SharedTokenizer(spark)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix, along with its source's target."""
    plan = plan_production_mix(read_table(spark, sf_dir, "documents"))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies as taken"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's position and checksum."""
    output_dir = ScratchDir(spark, "token-files").path("tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        SharedTokenizer(spark, remembered=1_000_000),
        output_dir,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
