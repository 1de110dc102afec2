"""SentencePiece encoding with distinct sampled segmentations, for subword regularisation.

Encoding and decoding are deterministic narrow transformations: neither needs a shuffle, and a
retried task produces the same ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from clipdex.llm.batches import split_by_text_bytes, to_list_array
from clipdex.llm.piece_lattice import SegmentationLattice
from clipdex.llm.piece_vocabulary import PieceVocabulary
from clipdex.llm.rows import sanitize_text

# A lattice uses up to about 150 bytes of memory per byte of text.
_LATTICE_BATCH_BYTES = 2**19

_SAMPLES_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trips boolean"


def sample_segmentations(
    docs: DataFrame, vocabulary: PieceVocabulary, num_samples: int, *, seed: int = 0
) -> DataFrame:
    """Sample ``num_samples`` distinct segmentations of each full ``text``, without replacement.

    Returns one row per sample with ``doc_id``, the zero-based ``sample`` index, the piece ``ids``,
    their ``log_prob``, and ``log_inclusion``, the log inclusion probability. Weighting samples by
    ``exp(log_prob - log_inclusion)`` gives unbiased estimates of sums over all segmentations.
    ``round_trips`` is true if the ids decode to the exact text, which fails only when the model
    normalises the text or cannot represent a character.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so duplicate rows get the same
    samples; a null id is a valid key. A text with fewer segmentations returns all of them, and a
    null or empty text returns a single sample with no ids. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    if num_samples < 1:
        raise ValueError("samples must be at least 1")
    seeded_docs = docs.select(
        "doc_id",
        sanitize_text("text").alias("text"),
        xxhash64(lit(seed), "doc_id").alias("seed"),
    )
    return seeded_docs.mapInArrow(
        partial(_sample_batches, vocabulary=vocabulary, count=num_samples),
        f"doc_id {seeded_docs.dtypes[0][1]}, {_SAMPLES_SCHEMA}",
    )


def decode_pieces(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Decode a column of piece id arrays to text using :meth:`PieceVocabulary.decode`."""

    @arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return vocabulary.decode(sequences)

    return decode(ids)


def _sample_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: PieceVocabulary, count: int
) -> Iterator[pa.RecordBatch]:
    normaliser = vocabulary.normaliser()
    for batch in split_by_text_bytes(batches, _LATTICE_BATCH_BYTES):
        texts = [
            normaliser.normalize(text).encode() for text in batch["text"].to_pylist()
        ]
        samples_by_doc = SegmentationLattice(texts, vocabulary).sample(
            batch["seed"].to_numpy().view(np.uint64), count
        )
        rows = (
            (i, j, *sample)
            for i, samples in enumerate(samples_by_doc)
            for j, sample in enumerate(samples)
        )
        doc_indices, sample_indices, sequences, log_probs, log_inclusions = map(
            list, zip(*rows)
        )
        ids = to_list_array(sequences)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "sample": pa.array(sample_indices, pa.int32()),
                "ids": ids,
                "log_prob": log_probs,
                "log_inclusion": log_inclusions,
                "round_trips": pc.equal(
                    vocabulary.decode(ids), batch["text"].take(doc_indices)
                ),
            }
        )
