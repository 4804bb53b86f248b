"""Vectorized helpers for Arrow text batches, shared by operators that run Python on the executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """A batch's tokens in order, each with its `vocabulary` index (`codes`) and source text index (`owners`)."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.bincount(self.owners, token_values, len(self.counts)).astype(np.int64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into roughly `max_bytes` of text each, to bound task memory usage."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace (space and control characters 9 to 13)."""
    token_lists = pc.ascii_split_whitespace(texts)
    return dictionary_encode_tokens(
        token_lists, lambda vocabulary: pc.not_equal(vocabulary, "")
    )


def dictionary_encode_tokens(token_lists: pa.ListArray, predicate) -> TokenizedTexts:
    """Dictionary-encode token lists, dropping tokens for which `predicate(vocabulary)` is false."""
    encoded = pc.dictionary_encode(token_lists.flatten())
    codes = encoded.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
    )
    mask = predicate(encoded.dictionary).to_numpy(zero_copy_only=False)[codes]
    return TokenizedTexts(
        encoded.dictionary,
        codes[mask],
        text_indices[mask],
        np.bincount(text_indices[mask], minlength=len(token_lists)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array where element i holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )
