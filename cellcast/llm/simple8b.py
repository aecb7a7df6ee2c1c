"""Vectorized Simple-8b word-aligned integer encoding (Anh and Moffat, 2010).

The top 4 bits of each 64-bit word are a selector for how many equal-width values the other 60 bits
hold. Values are encoded in word-aligned blocks, so each block can be decoded independently and the
encoder can process all blocks at once. A large outlier would force a wide selector on its
neighbours, so it is escaped: the word stores a marker and the value goes into a separate array.
"""

from typing import NamedTuple

import numpy as np

from cellcast.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

VALUES_PER_BLOCK = 1024

_SELECTOR_SHIFT = 60
_MAX_VALUE = 2**32 - 1
_SAMPLE_BLOCKS = 16


class EncodedValues(NamedTuple):
    """Simple-8b encoded values. Values >= `marker` are stored in `escapes`.

    Row i of `block_offsets` holds block i's word and escape offsets; the last row holds the totals.
    """

    size: int
    marker: int
    block_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def encode(values: np.ndarray) -> EncodedValues:
    """Encode unsigned 32-bit values, greedily packing as many as fit into each word."""
    blocks = np.pad(values.astype(np.uint32), (0, -len(values) % VALUES_PER_BLOCK))
    blocks = blocks.reshape(-1, VALUES_PER_BLOCK)
    marker = _choose_escape_marker(blocks[:: max(1, len(blocks) // _SAMPLE_BLOCKS)])
    is_escaped = blocks >= marker
    escapes = blocks[is_escaped]
    blocks[is_escaped] = marker

    selectors = _choose_densest_selectors(blocks)
    is_word_start = _find_word_starts(selectors)
    starts = np.flatnonzero(is_word_start)
    word_selectors = selectors.ravel()[starts]
    words = word_selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for word_indices, count, width in _group_by_selector(word_selectors):
        group_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            payload |= blocks.ravel()[group_starts + slot].astype(np.uint64) << (
                slot * width
            )
        words[word_indices] = payload
    offsets = [
        lengths_to_offsets(mask.sum(axis=1)) for mask in (is_word_start, is_escaped)
    ]
    return EncodedValues(len(values), marker, np.column_stack(offsets), words, escapes)


def decode(
    encoded: EncodedValues, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in the range [`start`, `stop`), reading only the blocks that contain them."""
    stop = encoded.size if stop is None else stop
    first_block = start // VALUES_PER_BLOCK
    end_block = -(-stop // VALUES_PER_BLOCK)
    word_range, escape_range = encoded.block_offsets[[first_block, end_block]].T
    words = encoded.words[slice(*word_range)]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            values[group_starts + slot] = (payload >> (slot * width)) & (
                (1 << width) - 1
            )
    values[values == encoded.marker] = encoded.escapes[slice(*escape_range)]
    base_offset = first_block * VALUES_PER_BLOCK
    return values[start - base_offset : stop - base_offset]


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, value count, bit width) for each used selector with non-zero width."""
    used = np.flatnonzero(
        (np.bincount(selectors, minlength=len(SELECTOR_BIT_WIDTHS)) > 0)
        & (SELECTOR_BIT_WIDTHS > 0)
    )
    return [
        (
            np.flatnonzero(selectors == s),
            int(SELECTOR_COUNTS[s]),
            int(SELECTOR_BIT_WIDTHS[s]),
        )
        for s in used
    ]


def _choose_densest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, staying within its block."""
    selectors = np.full(blocks.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    window_max, window_size = blocks, 1
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1].tolist(),
        SELECTOR_BIT_WIDTHS[-2::-1].tolist(),
        strict=True,
    ):
        step = count - window_size
        window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
        window_size = count
        fits = window_max < (1 << width)
        if not fits.any():
            break
        # If a selector fits, so do all sparser ones, so decrementing once per fit gives the densest.
        selectors[:, : fits.shape[1]] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that start a word, scanning all blocks at once."""
    is_word_start = np.zeros(selectors.size, bool)
    cursors = np.arange(0, selectors.size, VALUES_PER_BLOCK)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors.ravel()[cursors]]
        cursors = cursors[cursors % VALUES_PER_BLOCK != 0]
    return is_word_start.reshape(selectors.shape)


def _choose_escape_marker(blocks: np.ndarray) -> int:
    """Return the escape marker that minimizes the estimated encoded size of `blocks`."""

    def estimate_bytes(marker: int) -> float:
        selectors = _choose_densest_selectors(np.minimum(blocks, marker))
        return (8 / SELECTOR_COUNTS[selectors]).sum() + 4 * (blocks >= marker).sum()

    markers = [
        (1 << width) - 1
        for width in SELECTOR_BIT_WIDTHS[::-1].tolist()
        if 0 < width < 32
    ]
    return min([_MAX_VALUE, *markers], key=estimate_bytes)
