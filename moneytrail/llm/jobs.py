"""The corpus operators applied to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from . import bpe, exact_dedup, html_text, language_id, mixing, near_dup, quality, repeats, sharding, token_files


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix of all sources takes of each document."""
    return mixing.mix_plan(read_table(spark, data_dir, "documents")).drop("shards")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for each document."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return bpe.encoding_digests(read_table(spark, data_dir, "documents"), bpe.vocabulary_path())


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read back their positions and checksums."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), bpe.vocabulary_path(), path)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept_text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dup.near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, by id, is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight shards, and tell which ones a ninth would take."""
    tree = sharding.even_tree(regions=2, racks=2, shards=2)
    return sharding.place_documents(read_table(spark, data_dir, "documents"), tree, sharding.with_new_region(tree))
