"""An adaptive, context-mixing range coder for token ids.

Ids are encoded in blocks. Each block starts from the same prior and adapts only to its own data, so
blocks can be decoded independently and NumPy can vectorize over thousands of them, one per *lane*.

The probability of an id is a weighted sum of three predictions: order 0 from the block's recent
counts, and orders 1 and 2 from the id that last followed the same one or two ids. The weights are
learned online within the block, separately for each pair of order-1 and order-2 confidence levels.
"""

import zlib
from itertools import product
from typing import NamedTuple

import numpy as np

IDS_PER_BLOCK = 2048
MAX_ALPHABET_SIZE = 1 << 21

_CLASSES, _GROUP = 128, 8
_REFRESH_STEPS = 128
_PRIOR_WEIGHT = 128
_COUNT_UNIT = 4096
_ORDER_0_MASS = (_PRIOR_WEIGHT + 2 * _REFRESH_STEPS) * _COUNT_UNIT

# Each hash slot packs the predicted symbol, 8 context check bits and a run length from 0 to 3.
_NUM_HASH_SLOTS = 1 << 10
_CHECK_BITS = 0x3FC
_RUN_BITS = 0x3
_GUESS_SHIFT = 10
_HASH_MULTIPLIER = 0x2545F491
# Initial masses of the order-1 and order-2 predictions by run length, relative to order 0's mass.
_INITIAL_MASSES = (0, 1 / 16, 3 / 16, 1 / 2), (0, 1 / 8, 1 / 2, 2)
# Each update adds at most 2**-shift of the order-0 mass, so a block's total stays below 2**28.
_LEARNING_SHIFT = 5
_MIN_MASS = _ORDER_0_MASS >> 9

_FULL_RANGE = 1 << 62
_LOW_RANGE = 1 << 30
_WORD_MASK = (1 << 32) - 1
_INT31_MASK = (1 << 31) - 1
_TRANSPOSE_BLOCK_ROWS = 32


class CorruptBlockError(ValueError):
    """Raised when a decoded block does not match its checksum."""


class EncodedIds(NamedTuple):
    """The prior, per-block sizes and checksums, and encoded data, as arrays of 32-bit words."""

    alphabet: np.ndarray
    class_counts: np.ndarray
    block_ids: np.ndarray
    block_words: np.ndarray
    checksums: np.ndarray
    words: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode a non-empty array of unsigned 32-bit ids below ``MAX_ALPHABET_SIZE``."""
    if ids.max() >= MAX_ALPHABET_SIZE:
        raise ValueError(f"id {ids.max()} is not below {MAX_ALPHABET_SIZE}")
    counts = np.bincount(ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    class_counts = np.diff(
        np.append(0, np.cumsum(counts[alphabet]))[_class_starts(len(alphabet))]
    )
    ranks = np.zeros(len(counts), np.int32)
    ranks[alphabet] = np.arange(len(alphabet))

    blocks = [
        ids[start : start + IDS_PER_BLOCK]
        for start in range(0, len(ids), IDS_PER_BLOCK)
    ]
    symbols = np.zeros((len(blocks), len(blocks[0])), np.int32)
    for row, block in zip(symbols, blocks):
        row[: len(block)] = ranks.take(block)
    model = _Mixture(len(alphabet), class_counts, len(blocks))
    words, sizes = _encode_lanes(_blocked_transpose(symbols), model)
    fields = (
        alphabet,
        class_counts,
        [*map(len, blocks)],
        sizes,
        [*map(zlib.crc32, blocks)],
        words,
    )
    return EncodedIds(*(np.asarray(field, "<u4") for field in fields))


def decode(encoded: EncodedIds, blocks: slice = slice(None)) -> np.ndarray:
    """Decode a contiguous range of blocks (all by default) and verify their checksums."""
    sizes = encoded.block_ids[blocks]
    words = encoded.words
    position = (np.cumsum(encoded.block_words, dtype=np.int64) - encoded.block_words)[
        blocks
    ] + 1
    offset = (words[position - 1].astype(np.int64) << 32) | words[position]
    span = np.full(len(sizes), _FULL_RANGE)
    model = _Mixture(len(encoded.alphabet), encoded.class_counts, len(sizes))
    ids = np.empty((sizes[0], len(sizes)), "<u4")
    for step in range(sizes[0]):
        span //= (total := model.predict())
        # Clamp the target. Only corrupt data is out of range, and the checksum will catch it.
        symbol = model.find(
            np.minimum((offset // span).astype(np.int32) & _INT31_MASK, total - 1)
        )
        low, width = model.observe(symbol)
        ids[step] = encoded.alphabet.take(symbol)
        offset -= low * span
        span *= width
        renorm_lanes = (span < _LOW_RANGE).nonzero()
        position[renorm_lanes] += 1
        offset[renorm_lanes] = (offset[renorm_lanes] << 32) | words.take(
            position[renorm_lanes], mode="clip"
        )
        span[renorm_lanes] <<= 32
    ids = _blocked_transpose(ids)
    for lane, block_index in enumerate(range(len(encoded.checksums))[blocks]):
        if zlib.crc32(ids[lane, : sizes[lane]]) != encoded.checksums[block_index]:
            raise CorruptBlockError(f"block {block_index} fails its checksum")
    return ids.ravel()[: sizes.sum()]


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in blocks of rows that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TRANSPOSE_BLOCK_ROWS):
        result[:, start : start + _TRANSPOSE_BLOCK_ROWS] = matrix[
            start : start + _TRANSPOSE_BLOCK_ROWS
        ].T
    return result


def _encode_lanes(
    symbols: np.ndarray, model: "_Mixture"
) -> tuple[np.ndarray, np.ndarray]:
    """Range-encode each lane's symbols. Return all output words and the word count per lane.

    Increments to the lower bound are summed per 32-bit shift, and carries propagate at the end.
    """
    n_steps, n_lanes = symbols.shape
    sums = np.zeros((n_steps + 2) * n_lanes, np.int64)
    pending_low = np.zeros(n_lanes, np.int64)
    position = np.arange(n_lanes) + n_lanes
    span = np.full(n_lanes, _FULL_RANGE)
    for symbol in symbols:
        span //= model.predict()
        low, width = model.observe(symbol)
        pending_low += low * span
        span *= width
        renorm_lanes = (span < _LOW_RANGE).nonzero()
        write_pos = position[renorm_lanes]
        sums[write_pos], pending_low[renorm_lanes], position[renorm_lanes] = (
            pending_low[renorm_lanes],
            0,
            write_pos + n_lanes,
        )
        span[renorm_lanes] <<= 32
    sums[position] = pending_low
    sizes = position // n_lanes + 1
    sums = sums.reshape(-1, n_lanes)[: sizes.max()]
    for k in range(len(sums) - 1, 0, -1):
        sums[k - 1] += sums[k] >> 32
    return sums.T[np.arange(len(sums)) < sizes[:, None]] & _WORD_MASK, sizes


def _class_starts(n_symbols: int) -> np.ndarray:
    """Return the class boundaries over symbols, which are frequency ranks.

    Frequent symbols get their own class, and rarer ones share increasingly wide classes.
    """
    n_excess = max(n_symbols - _CLASSES, 0)
    return np.array(
        [
            min(n_symbols, k + n_excess * k**6 // _CLASSES**6)
            for k in range(_CLASSES + 1)
        ]
    )


class _Mixture:
    """Context-mixing model for all lanes. Each step calls :meth:`predict`, then :meth:`observe`.

    Every table has one column per lane, which keeps commonly accessed entries adjacent in memory.
    """

    def __init__(self, n_symbols: int, class_counts: np.ndarray, n_lanes: int):
        self._lanes = n_lanes
        self._lane = np.arange(n_lanes)
        self._starts = _class_starts(n_symbols).astype(np.int32)
        self._sizes = np.diff(self._starts)[:, None]
        classes = np.repeat(np.arange(_CLASSES), self._sizes[:, 0])
        self._row_of = classes * n_lanes
        self._place_of = np.arange(n_symbols, dtype=np.int32) - self._starts[classes]
        counts = class_counts.astype(np.int64)[:, None]
        self._prior = (counts * (_PRIOR_WEIGHT * _COUNT_UNIT) // counts.sum()).astype(
            np.int32
        )
        self._recent = np.zeros((_CLASSES, n_lanes), np.int32)
        self._uncounted: list[np.ndarray] = []
        self._scale_order_0()

        self._contexts = np.zeros((2, n_lanes), np.int32)
        self._first_slots = np.int32(
            [self._lane, self._lane + _NUM_HASH_SLOTS * n_lanes]
        )
        self._successors = np.zeros(2 * _NUM_HASH_SLOTS * n_lanes, np.int32)

        initial_masses = np.int32(
            np.array(list(product(*_INITIAL_MASSES))) * _ORDER_0_MASS
        )
        self._first_cells = np.array(
            [self._lane, self._lane + len(initial_masses) * n_lanes]
        )
        self._learned_masses = np.repeat(initial_masses.T, n_lanes)

    def predict(self) -> np.ndarray:
        """Mix the three predictions for the next symbol, and return each lane's total mass."""
        slots = (self._contexts & (_NUM_HASH_SLOTS - 1)) * self._lanes
        self._slots = (slots + self._first_slots).astype(np.intp)
        self._checks = (self._contexts >> 8) & _CHECK_BITS
        entries = self._successors.take(self._slots)
        self._guesses = entries >> _GUESS_SHIFT
        self._runs = (entries & _RUN_BITS) * ((entries & _CHECK_BITS) == self._checks)

        confidence = (self._runs[0] * 4 + self._runs[1]) * self._lanes
        self._mass_cells = self._first_cells + confidence.astype(np.intp)
        self._masses = self._learned_masses.take(self._mass_cells)
        self._total = self._totals + self._masses[0] + self._masses[1]
        return self._total

    def find(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target``."""
        _, lows, _ = self._order_0(self._guesses)
        order_2_is_lower = self._guesses[1] < self._guesses[0]
        lows[0] += self._masses[1] * order_2_is_lower
        lows[1] += self._masses[0] * ~order_2_is_lower
        mass_below = np.minimum(np.maximum(target, lows) - lows, self._masses)
        target = target - mass_below[0] - mass_below[1]

        # Find the class group with one vectorized comparison, then binary search within it.
        group = (self._group_lows <= target).sum(axis=0, dtype=np.uint8)
        cells = self._lane + group * np.int64(_GROUP * self._lanes)
        stride = _GROUP
        while stride := stride // 2:
            cell_offset = stride * self._lanes
            cells += (self._lows[cell_offset:].take(cells) <= target) * cell_offset
        index_in_class = (target - self._lows.take(cells)) // self._units.take(cells)
        return self._starts.take(cells // self._lanes) + index_in_class

    def observe(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower bound and width of the symbol's interval, and update the model."""
        cells, low, base_width = self._order_0(symbol)
        hits = self._guesses == symbol
        mass_below = self._masses * (self._guesses < symbol)
        contributions = self._masses * hits
        width = base_width + contributions[0] + contributions[1]

        # Move each prediction's mass toward its share of the observed symbol's probability.
        contributions = (contributions >> 8) * (self._total // ((width >> 8) + 1))
        contributions += _MIN_MASS - self._masses
        updated_masses = self._masses + (contributions >> _LEARNING_SHIFT)
        self._learned_masses[self._mass_cells.ravel()] = updated_masses.ravel()
        runs = self._runs * hits + 1
        runs -= runs >> 2
        entries = (symbol << _GUESS_SHIFT) | self._checks | runs
        self._successors[self._slots.ravel()] = entries.ravel()
        self._contexts[1] = self._contexts[0] * _HASH_MULTIPLIER + symbol
        self._contexts[0] = symbol
        self._count(cells)
        return low + mass_below[0] + mass_below[1], width

    def _order_0(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbols = symbols.astype(np.intp)
        cells = self._lane + self._row_of.take(symbols)
        widths = self._units.take(cells)
        return (
            cells,
            self._lows.take(cells) + self._place_of.take(symbols) * widths,
            widths,
        )

    def _count(self, cells: np.ndarray) -> None:
        """Buffer observations, periodically flushing them to the decaying order-0 counts."""
        self._uncounted.append(cells)
        if len(self._uncounted) == _REFRESH_STEPS:
            for buffered_cells in self._uncounted:
                np.add.at(self._recent.ravel(), buffered_cells, np.int32(_COUNT_UNIT))
            self._uncounted.clear()
            self._scale_order_0()
            self._recent >>= 1

    def _scale_order_0(self) -> None:
        widths = (self._recent + self._prior) // np.maximum(self._sizes, 1) + 1
        cumulative = np.zeros((_CLASSES + 1, self._lanes), np.int32)
        for k, masses in enumerate(widths * self._sizes):
            np.add(cumulative[k], masses, out=cumulative[k + 1])
        self._units, self._lows = widths.ravel(), cumulative.ravel()
        self._group_lows, self._totals = cumulative[_GROUP:-1:_GROUP], cumulative[-1]
