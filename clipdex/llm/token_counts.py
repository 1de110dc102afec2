"""Token counting with a cache keyed by content digest and tokenizer digest.

The cache is a Parquet table partitioned by tokenizer version. Each run joins its content digests
to the cache, tokenizes each cache miss once, and appends the new counts. Recounting a corpus costs
one scan and a join on digests. When only a few texts are new, almost no cached text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    zeroifnull,
)

from clipdex.llm.batches import split_by_text_bytes, dictionary_encode_words
from clipdex.llm.rows import digest_key, sanitize_text, split_by_bloom_filter
from clipdex.sources.filesystem import exists
from clipdex.sources.workspace import save_step

_COUNTS_SCHEMA = "digest binary, n_tokens bigint"
# Bump this when the normalisation or counting logic changes, to invalidate cached counts.
_RULES_VERSION = "1"

_SPLIT_BATCH_BYTES = 2**24
_ENCODE_BATCH_BYTES = 2**18

# Any run of ASCII whitespace except a single space, the common case that needs no replacement.
_IRREGULAR_SPACING_PATTERN = r"\s(?:\s+|(?<! ))"

# Covers every kind of ASCII whitespace, between letters, digits, punctuation and combining marks.
_SPACING_PROBE = " It 's  12\t34\n\n. ,\r\ne ́\x0b日\x0c本 Σ aΣ end "


class TokenCounter:
    """Token counter backed by a ``tokenizers`` ``.json`` or ``sentencepiece`` ``.model`` file.

    It does not add special tokens, truncate or pad. Special-token strings in the text get the
    library's default handling. The loaded tokenizer is serialized to tasks instead of its path.
    """

    def __init__(self, path: str):
        model_bytes = Path(path).read_bytes()
        if path.endswith(".json"):
            library = tokenizers
            self._tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        elif path.endswith(".model"):
            library = sentencepiece
            self._tokenizer = sentencepiece.SentencePieceProcessor(
                model_proto=model_bytes
            )
        else:
            raise ValueError(f"expected a .json or .model file, got {path}")
        versions = f"{_RULES_VERSION} {library.__name__} {library.__version__} "
        self.version = hashlib.sha256(versions.encode() + model_bytes).hexdigest()
        probe_ids, *ids_by_word = self._encode(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self.ignores_spacing = probe_ids == list(chain.from_iterable(ids_by_word))

    def normalise(self, text: Column) -> Column:
        """Sanitize text (null becomes empty) and collapse whitespace if the tokenizer ignores it."""
        text = sanitize_text(text)
        return (
            trim(regexp_replace(text, _IRREGULAR_SPACING_PATTERN, " "))
            if self.ignores_spacing
            else text
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text. If whitespace only separates words, encode each word once."""
        if not self.ignores_spacing:
            return self._count_each(texts)
        unique_words, indices, offsets = dictionary_encode_words(texts)
        prefix_sums = np.concatenate(
            [[0], np.cumsum(self._count_each(unique_words)[indices])]
        )
        return np.diff(prefix_sums[offsets])

    def _count_each(self, texts: pa.Array) -> np.ndarray:
        chunks = split_by_text_bytes(
            [pa.record_batch({"text": texts})], _ENCODE_BATCH_BYTES
        )
        encoded = chain.from_iterable(
            self._encode(chunk["text"].to_pylist()) for chunk in chunks
        )
        return np.fromiter(map(len, encoded), np.int64, len(texts))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if isinstance(self._tokenizer, tokenizers.Tokenizer):
            # Unlike the batch methods, encode() is single-threaded and only uses the task's core.
            return [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
        return self._tokenizer.encode(texts, num_threads=1)


def count_tokens(docs: DataFrame, counter: TokenCounter, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, the UTF-8 size ``n_bytes`` and ``n_tokens`` for each full ``text``.

    ``cache_dir`` must be shared by all executors; it is created on first use and is append-only.
    Runs that share a cache should be sequential, although duplicate cache entries are harmless.

    Returns one row per input row, even for null or duplicate ids. Null text is treated as empty.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    folder = f"{cache_dir}/tokenizer={counter.version}"
    hashed_docs = docs.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        counter.normalise(col("text")).alias("text"),
    ).withColumn("digest", digest_key(sha2("text", 256)))
    doc_keys = save_step(hashed_docs.drop("text"))
    digests = doc_keys.select("digest").distinct()

    cache_misses = save_step(
        digests.join(_read_cached_counts(spark, folder), "digest", "left_anti")
    )
    if not cache_misses.isEmpty():
        texts = hashed_docs.select("digest", "text")
        if exists(spark, folder):
            texts, _ = split_by_bloom_filter(texts, cache_misses, "digest")
        # Deduplication also runs map-side, so heavily duplicated texts do not skew the shuffle.
        uncached = texts.dropDuplicates(["digest"]).join(
            cache_misses, "digest", "left_semi"
        )
        new_counts = uncached.mapInArrow(
            partial(_count_batches, counter=counter), _COUNTS_SCHEMA
        )
        new_counts.write.mode("append").parquet(folder)

    counts = (
        _read_cached_counts(spark, folder)
        .dropDuplicates(["digest"])
        .join(digests, "digest", "left_semi")
    )
    # With both sides materialized, Spark's skew join optimization splits hot digests automatically.
    return doc_keys.join(save_step(counts), "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_COUNTS_SCHEMA).parquet(
        *([folder] if exists(spark, folder) else [])
    )


def _count_batches(
    batches: Iterable[pa.RecordBatch], counter: TokenCounter
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_bytes(batches, _SPLIT_BATCH_BYTES):
        yield pa.record_batch(
            {"digest": batch["digest"], "n_tokens": counter.count(batch["text"])}
        )
