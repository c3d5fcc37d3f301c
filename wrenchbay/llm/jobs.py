"""The training-data jobs over a folder of Parquet tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from wrenchbay.llm import (
    archive,
    byte_pairs,
    language,
    licences,
    near_text,
    near_vectors,
    packing,
    personal_data,
    quality,
    repeats,
    secret_scan,
    vector_codes,
    whitening,
)
from wrenchbay.session import checkpoint_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest and all spans."""
    return personal_data.personal_data_spans(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return quality.quality_figures(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return near_text.near_text_groups(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(
        _table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language.predict_languages(_table(spark, folder, "documents"))


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-pair tokens and decoded again, as digests."""
    return byte_pairs.encoding_digests(
        _table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and group of near duplicates."""
    return near_vectors.near_vector_groups(_table(spark, folder, "embeddings"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document's notices name."""
    return licences.find_licences(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, and how many of them look live."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page archived as a WARC record and read back."""
    place = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    archive.write_archive(_table(spark, folder, "pages"), place)
    return archive.record_figures(archive.read_records(spark, place))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a short code, with its error and that of its label."""
    return vector_codes.vector_code_figures(_table(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whitened_components(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds too."""
    return repeats.repeat_figures(_table(spark, folder, "documents"))
