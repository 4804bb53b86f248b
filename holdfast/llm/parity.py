"""Shingle sets and parity sketches for near-duplicate detection.

A sketch hashes a set's shingles into buckets and XORs each bucket's contents. Shingles shared by two sets cancel out,
so every bucket where two sketches differ contains a shingle from the symmetric difference. The Hamming distance
between the sketches is therefore a lower bound on the size of that difference.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    positions_within_runs,
    mix64,
    split_words,
)

_BITS_PER_DIFFERENCE = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(f"{self} needs at least one word and 1 to 100 percent.")

    def most_differences(self, smaller_size: int) -> int:
        """Return the maximum symmetric difference of a matching pair, given an upper bound on the smaller set size."""
        return (100 - self.min_percent) * smaller_size // self.min_percent

    def allows(self, n_differences, total_size):
        return (100 + self.min_percent) * n_differences <= (
            100 - self.min_percent
        ) * total_size


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    Only ASCII letters are lowercased. A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(
        hash_strings(words.vocabulary)[words.codes], np.zeros(width, np.uint64)
    )
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = np.repeat(
        lengths_to_offsets(words.counts)[:-1], shingle_counts
    ) + positions_within_runs(shingle_counts)
    lengths = np.repeat(words.counts, shingle_counts)
    shingles = hashes[starts]
    for step in range(1, width):
        shingles = mix64(shingles) + hashes[step:][starts] * (lengths > step)
    offsets = lengths_to_offsets(shingle_counts).tolist()
    return [
        _unique_sorted(np.sort(shingles[start:stop]))
        for start, stop in zip(offsets, offsets[1:])
    ]


def band_keys(
    shingles: np.ndarray, likeness: SimilaritySettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the maximum number of mismatched buckets and the join keys for each size band where the set can match.

    A pair joins in the band of its smaller set, and sizes double from band to band. Buckets are 64 bits wide, and each
    key hashes a band, bucket index and bucket value. Only the fullest buckets become keys (prefix filtering): all sets
    order identical buckets the same way, so by the pigeonhole principle a matching pair shares at least as many keys
    as are emitted beyond the mismatch limit.
    """
    size = len(shingles)
    min_match_size = max(1, -(-size * likeness.min_percent // 100))
    for band in range(min_match_size.bit_length(), size.bit_length() + 1):
        band_max_diff = likeness.most_differences(2**band - 1)
        max_diff = min(band_max_diff, likeness.most_differences(size))
        min_shared = band_max_diff // 4 + 2
        buckets = np.zeros(band_max_diff + 2 * min_shared, np.uint64)
        bucket_ids = (shingles % np.uint64(len(buckets))).astype(np.intp)
        np.bitwise_xor.at(buckets, bucket_ids, shingles)
        top_ids = np.argsort(
            -np.bincount(bucket_ids, minlength=len(buckets)), kind="stable"
        )[: max_diff + min_shared]
        yield max_diff, (
            buckets[top_ids] ^ mix64((top_ids << 6 | band).astype(np.uint64))
        ).view(np.int64)


def linked_pairs(
    groups: np.ndarray,
    sets: Sequence[np.ndarray],
    n_left: int,
    likeness: SimilaritySettings,
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of matching sets that are in different `groups` at the time of comparison.

    The first `n_left` sets are compared with the remaining sets, or with each other if none remain. Sketches with
    one-bit buckets prune most pairs before the exact intersection is computed.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    n_bits = 64 * (
        1 + _BITS_PER_DIFFERENCE * likeness.most_differences(int(sizes.max())) // 64
    )
    sketches = np.stack([bit_sketch(shingles, n_bits) for shingles in sets])
    for left in range(n_left):
        start = n_left if n_left < len(sets) else left + 1
        candidates = start + np.flatnonzero(groups[start:] != groups[left])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        for right in candidates[
            likeness.allows(distances, sizes[candidates] + sizes[left])
        ]:
            if groups[right] != groups[left] and _meets_similarity_threshold(
                sets[left], sets[right], likeness
            ):
                yield left, right


def all_links(
    groups: np.ndarray,
    sets: Sequence[np.ndarray],
    n_left: int,
    likeness: SimilaritySettings,
) -> np.ndarray:
    """Return the (lower, higher) group IDs of every pair from `linked_pairs`."""
    return np.sort(
        groups[np.fromiter(linked_pairs(groups, sets, n_left, likeness), (np.intp, 2))]
    )


def spanning_links(
    groups: np.ndarray,
    sets: Sequence[np.ndarray],
    n_left: int,
    likeness: SimilaritySettings,
) -> np.ndarray:
    """Return a minimal set of group ID pairs with the same connected components as `all_links`.

    Sets that are already connected are not compared.
    """
    components = groups.copy()
    for left, right in linked_pairs(components, sets, n_left, likeness):
        low, high = sorted((components[left], components[right]))
        components[components == high] = low
    return np.stack([components, groups], axis=1)[components != groups]


def bit_sketch(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    counts = np.bincount(
        (shingles % np.uint64(n_bits)).astype(np.intp), minlength=n_bits
    )
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _meets_similarity_threshold(
    left: np.ndarray, right: np.ndarray, likeness: SimilaritySettings
) -> bool:
    n_shared = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return likeness.allows(
        len(left) + len(right) - 2 * n_shared, len(left) + len(right)
    )


def _unique_sorted(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
