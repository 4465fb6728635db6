"""Vectorized counting of character 1-, 2- and 3-grams over a batch of texts.

Texts are lowercased, and every non-letter becomes a word boundary, written ``_``. An n-gram is
encoded as three 18-bit character indices, padded with zeros. The top ten bits hold its *owner*, a
document or language index, so a single sort gives exact counts for up to 1,024 owners.
"""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np

MAX_OWNERS = 1 << 10

_BITS_PER_CHAR = 18
_CHAR_MASK = (1 << _BITS_PER_CHAR) - 1
_WORD_BOUNDARY = 1
_WINDOW_SIZE = 1 << 20


def count_ngrams(
    texts: Sequence[str], owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct ``(owner, n-gram, count)`` as arrays, sorted by length, owner and n-gram."""
    keys, counts = _count_trigrams(texts, owners)
    results = []
    for shift in (2 * _BITS_PER_CHAR, _BITS_PER_CHAR, 0):
        prefixes, sums = _sum_by_sorted_key(keys >> shift << shift, counts)
        first = (prefixes >> 2 * _BITS_PER_CHAR) & _CHAR_MASK
        middle = (prefixes >> _BITS_PER_CHAR) & _CHAR_MASK
        is_within_word = (middle > _WORD_BOUNDARY) | (
            (first > _WORD_BOUNDARY) & (shift > 0)
        )
        results.append((prefixes[is_within_word], sums[is_within_word]))
    keys, counts = map(np.concatenate, zip(*results))
    owners = keys >> 3 * _BITS_PER_CHAR
    ngrams = keys & ((1 << 3 * _BITS_PER_CHAR) - 1)
    return owners.view(np.int64), ngrams.view(np.int64), counts


def decode_ngram(ngram: int) -> str:
    """Decode an integer-encoded n-gram to a string such as ``_th``."""
    indices = (
        (ngram >> shift) & _CHAR_MASK
        for shift in (2 * _BITS_PER_CHAR, _BITS_PER_CHAR, 0)
    )
    return "".join(_alphabet()[idx] for idx in indices if idx)


def number(ngram: str) -> int:
    """Encode an n-gram string as an integer; the inverse of :func:`decode_ngram`."""
    return sum(
        int(_char_index_table()[ord(c)]) << (2 - i) * _BITS_PER_CHAR
        for i, c in enumerate(ngram)
    )


@cache
def _alphabet() -> str:
    return "\0_" + "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))


@cache
def _char_index_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _WORD_BOUNDARY, np.uint64)
    table[_to_code_points(_alphabet()[1:])] = np.arange(1, len(_alphabet()))
    return table


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts, starts)


def _count_trigrams(
    texts: Sequence[str], owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the trigram at each position, using fixed-size windows regardless of text length."""
    padded = [f" {text.lower()} " for text in texts]
    char_owners = np.repeat(owners.astype(np.uint16), [len(text) for text in padded])
    joined = "".join(padded) + "  "
    window_counts = []
    for start in range(0, len(char_owners), _WINDOW_SIZE):
        chars = _char_index_table().take(
            _to_code_points(joined[start : start + _WINDOW_SIZE + 2])
        )
        keys = char_owners[start : start + _WINDOW_SIZE].astype(np.uint64)
        for shifted in (chars[:-2], chars[1:-1], chars[2:]):
            keys <<= _BITS_PER_CHAR
            keys |= shifted
        window_counts.append(np.unique(keys, return_counts=True))
    keys, counts = map(np.concatenate, zip(*window_counts))
    order = np.argsort(keys, kind="stable")
    return keys[order], counts[order]
