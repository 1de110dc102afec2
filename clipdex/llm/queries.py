"""Queries that run the operators with production settings on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from clipdex.llm.inputs import read_corpus, tokenizer_file
from clipdex.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from clipdex.llm.min_max_hash import MinMaxHash
from clipdex.llm.mixing import MixPlan, assign_cyclic_weights
from clipdex.llm.near_duplicates import group_near_duplicates
from clipdex.llm.neighbours import find_nearest_neighbours
from clipdex.llm.piece_vocabulary import PieceVocabulary
from clipdex.llm.pieces import sample_segmentations
from clipdex.llm.sharding import assign_shards
from clipdex.llm.token_counts import TokenCounter, count_tokens
from clipdex.llm.warc_reader import read_warc, resolve_revisits
from clipdex.llm.warc_writer import write_warc
from clipdex.sources.workspace import new_temp_path

QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
NUM_SHARDS = 24
NUM_FOLDS = 5
PIECE_MODEL = "piece_bpe_32k.model"
NUM_SEGMENTATIONS = 2
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def document_token_counts(
    spark: SparkSession, sf_dir: str, cache: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length.

    Pass a ``cache`` directory to reuse counts across runs. By default each run creates a new one.
    """
    counts = count_tokens(
        read_corpus(spark, sf_dir, "documents"),
        TokenCounter(tokenizer_file(COUNTING_TOKENIZER)),
        cache or new_temp_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents with a word-bigram Jaccard similarity >= 0.8."""
    docs = read_corpus(spark, sf_dir, "documents")
    return group_near_duplicates(docs, MinMaxHash(shingle_words=2))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a manifest that assigns each document to one of 24 shards, balanced by row count.

    ``size`` is the text size in bytes plus 8 for its length field. ``law`` names the balancing
    strategy, always equal row counts, so ``grown_shard`` (where a row would move if a shard were
    added) is always null.
    """
    content = coalesce("text", lit("")).cast("binary")
    manifest = read_corpus(spark, sf_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        "source",
    )
    return assign_shards(manifest, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag documents held out from training."""
    docs = read_corpus(spark, sf_dir, "documents")
    return identify_languages(docs, train_language_model(docs)).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to ``folder`` as WARC archives, read them back and return their metadata."""
    folder = folder or new_temp_path(spark, "warc")
    write_warc(read_corpus(spark, sf_dir, "pages"), folder)
    return resolve_revisits(read_warc(spark, folder, with_payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document, each with a round-trip check."""
    return sample_production_segmentations(read_corpus(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the production mix takes per document, with its source's target."""
    return plan_production_mix(read_corpus(spark, sf_dir, "documents")).report()


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents, with a 20% holdout."""
    return fit_language_model(docs.filter(~_is_held_out()))


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus in at most two epochs, with source weights cycling 5, 2, 1."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return MixPlan(docs, weights, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS)


def sample_production_segmentations(docs: DataFrame) -> DataFrame:
    """Sample segmentations using the production vocabulary."""
    return sample_segmentations(
        docs, PieceVocabulary(tokenizer_file(PIECE_MODEL)), NUM_SEGMENTATIONS
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
