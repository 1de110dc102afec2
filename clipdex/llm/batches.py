"""Helpers for the Arrow batches that tasks receive and return."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``text`` besides its first row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        cuts = np.flatnonzero(np.diff(ends // limit, prepend=-1))
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space, so that work on a word can be done once per batch.

    Returns the distinct words, the place among them of every word in turn, and the bounds of each
    text's run in that second array. A null text has no words.
    """
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    return words.dictionary, words.indices.to_numpy(), bounds


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """One list per array. There must be at least one."""
    bounds = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate(arrays))


def from_list_array(lists: pa.ListArray) -> list[np.ndarray]:
    """One read-only array per list of numbers, without copying them."""
    values = lists.values.to_numpy()
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit numbers one to one onto random-looking ones (the SplitMix64 mixer)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
