"""Block-based Simple-8b word-aligned encoding (Anh and Moffat, 2010) of token ids, with escapes for large ids.

The top four bits of each 64-bit word are a selector that gives the number of equal-width values packed into the
other sixty, lowest bits first. One large id would widen every value in its word, so ids >= `ESCAPE_THRESHOLD` are
escaped: the main stream stores 0 for them and id + 1 otherwise, and a second stream stores id - `ESCAPE_THRESHOLD`.
Words never cross block boundaries, and both streams record the word offset of each block.
"""

from typing import NamedTuple

import numpy as np

from holdfast.llm.batches import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_IDS = 1024
ESCAPE_THRESHOLD = 2**15 - 1

_SELECTOR_SHIFT = np.uint64(60)
_MAX_COUNT_BY_WIDTH = COUNTS[np.searchsorted(WIDTHS, np.arange(61))].astype(np.uint8)
_DENSEST_SELECTOR_BY_COUNT = np.searchsorted(-COUNTS, -np.arange(COUNTS[0] + 1)).astype(
    np.uint8
)


class EncodedIds(NamedTuple):
    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids."""
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escaped = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    codes = ids + np.uint32(1)
    codes[escaped] = 0
    return EncodedIds(
        *pack(codes, block_offsets),
        *pack(
            ids[escaped] - np.uint32(ESCAPE_THRESHOLD),
            np.searchsorted(escaped, block_offsets),
        ),
    )


def decode(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions [`start`, `stop`), decoding only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    codes = unpack(
        encoded.words[
            encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
        ]
    )
    escape_values = unpack(
        encoded.escapes[
            encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
        ]
    )
    ids = codes - np.uint32(1)
    ids[codes == 0] = escape_values + np.uint32(ESCAPE_THRESHOLD)
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack values into words, vectorized across blocks. Return the words and each block's word offset."""
    densest_selectors = _densest_selectors(values)
    chosen_selectors = np.full(len(values), len(COUNTS), np.uint8)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while (unfinished := cursors < ends).any():
        cursors = cursors[unfinished]
        ends = ends[unfinished]
        selectors = np.maximum(
            densest_selectors[cursors],
            _DENSEST_SELECTOR_BY_COUNT[np.minimum(ends - cursors, COUNTS[0])],
        )
        chosen_selectors[cursors] = selectors
        cursors = cursors + COUNTS[selectors]
    starts = np.flatnonzero(chosen_selectors < len(COUNTS))
    words = chosen_selectors[starts].astype(np.uint64) << _SELECTOR_SHIFT
    for word_indices, count, width in _group_by_selector(chosen_selectors[starts]):
        value_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            payload |= values[slot:][value_offsets].astype(np.uint64) << np.uint64(
                slot * width
            )
        words[word_indices] = payload
    return words, np.searchsorted(starts, block_offsets)


def unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        value_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            values[slot:][value_offsets] = (
                payload >> np.uint64(slot * width)
            ) & np.uint64(2**width - 1)
    return values


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most values into a word starting there."""
    max_counts = _MAX_COUNT_BY_WIDTH[np.frexp(values)[1]]
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for prev_count, count in zip(COUNTS[::-1].tolist(), COUNTS[-2::-1].tolist()):
        max_counts = np.minimum(
            max_counts[: prev_count - count], max_counts[count - prev_count :]
        )
        selectors[: len(max_counts)] -= max_counts >= count
    return selectors


def _group_by_selector(selectors: np.ndarray):
    """Yield (word indices, value count, bit width) for each selector that is present and has a payload."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(COUNTS)) * WIDTHS
    ):
        yield np.flatnonzero(selectors == selector), int(COUNTS[selector]), int(
            WIDTHS[selector]
        )
