"""Convert raw documents to training tokens: filter by language, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipdex.llm.inputs import read_corpus
from clipdex.llm.language_id import filter_identified_documents
from clipdex.llm.near_duplicates import drop_near_duplicates
from clipdex.llm.queries import (
    train_language_model,
    plan_production_mix,
    sample_production_segmentations,
)
from clipdex.sources.workspace import save_step


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters or an ambiguous language.

    The model is trained on the documents' own ``lang`` labels. With no labels, all are dropped.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% overlap of five-word shingles).

    Rows with no ID or no words are retained. Rows that share an ID are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by their target weights, downsampling and upsampling documents.

    A document sampled twice produces two rows. Documents without words are never sampled, and a
    null source sorts last.
    """
    return plan_production_mix(docs).rows()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two different encodings per row; null or empty text gets an empty encoding."""
    return sample_production_segmentations(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs
