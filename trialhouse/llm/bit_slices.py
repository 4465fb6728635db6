"""Bit-sliced Hamming search: each word operation compares a fingerprint with 64 others."""

from collections.abc import Iterator

import numpy as np

from trialhouse.llm.tasks import positions_within_groups, slice_by_size

_BLOCKS_PER_BATCH = 1 << 14
_PLANES_PER_CHECK = 8
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(65)], np.uint64).view(np.int64)


def iter_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    query_indices = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    n_blocks = (ends[query_indices] - 1) // 64 - (query_indices + 1) // 64 + 1
    for batch in slice_by_size(n_blocks, _BLOCKS_PER_BATCH):
        query = np.repeat(query_indices[batch], n_blocks[batch])
        block = (query + 1) // 64 + positions_within_groups(n_blocks[batch])
        lane_start = (query + 1 - 64 * block).clip(0, 64)
        lane_end = (ends[query] - 64 * block).clip(0, 64)
        lane_masks = _LOW_BIT_MASKS[lane_end] & ~_LOW_BIT_MASKS[lane_start]
        match_indices, lane_masks = _find_within_radius(
            planes, fingerprints[query], block, lane_masks, radius
        )
        pair, lane = np.nonzero(_unpack_bits(lane_masks))
        yield query[match_indices[pair]], 64 * block[match_indices[pair]] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word ``[b, k]`` holds bit ``b`` of the 64 fingerprints in block ``k``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<i8"
    )


def _find_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (query, block) pairs with a match within ``radius``.

    The 64 distances of a pair are accumulated in vertical counters, one word per binary digit. The
    counters are initialised so that a lane overflows exactly when its distance exceeds the radius.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = (1 << n_digits) - 1 - radius
    counters = np.array(
        [
            np.full(len(lane_masks), -(initial_count >> digit & 1))
            for digit in range(n_digits)
        ]
    )
    indices = np.arange(len(lane_masks))
    for bit in range(0, 64, 2):
        a, b = (planes[n].take(blocks) ^ -((queries >> n) & 1) for n in (bit, bit + 1))
        # A carry-save adder sums two planes at once; only its carry propagates to higher digits.
        partial_sum = counters[0] ^ a
        carry = (counters[0] & a) | (partial_sum & b)
        counters[0] = partial_sum ^ b
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks = (
                indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = counters[:, active]
            if not len(active):
                break
    return indices, lane_masks
