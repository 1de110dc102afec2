"""A compact serving index with dictionary-encoded document IDs and gap-encoded posting blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, explode, size

from clipdex.functions.gaps import decode_gaps, encode_gaps
from clipdex.operators.joins import join_lookup
from clipdex.operators.ordering import split_into_chunks, add_row_numbers
from clipdex.operators.postings import POSTING_KEYS
from clipdex.operators.search import get_all_documents


def build_document_dictionary(postings: DataFrame) -> DataFrame:
    """Map each ``document_id`` to a 1-based ``number``, assigned in ID order."""
    return add_row_numbers(get_all_documents(postings), [], ["document_id"]).select(
        col("place").alias("number"), "document_id"
    )


def pack_postings(
    postings: DataFrame, dictionary: DataFrame, block_size: int = 128
) -> DataFrame:
    """Encode distinct postings as blocks of a ``first_number`` followed by gaps in ``gaps_hex``."""
    numbered = join_lookup(postings, dictionary, ["document_id"])
    return split_into_chunks(numbered, ["object_type"], "number", block_size).select(
        "object_type",
        col("chunk_no").alias("block_no"),
        element_at("chunk", 1).alias("first_number"),
        size("chunk").alias("document_count"),
        encode_gaps(col("chunk")).alias("gaps_hex"),
    )


def unpack_postings(blocks: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Decode blocks into postings. Filter the blocks first to unpack only specific types."""
    numbers = decode_gaps(col("first_number"), col("gaps_hex"))
    numbered = blocks.select("object_type", explode(numbers).alias("number"))
    return join_lookup(numbered, dictionary, ["number"]).select(*POSTING_KEYS)
