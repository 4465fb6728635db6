"""Patience diff: align two sequences of line hashes, anchored on lines that are unique in both."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence


def patience_matches(old: Sequence[int], new: Sequence[int]) -> dict[int, int]:
    """Return an order-preserving mapping from aligned positions in ``new`` to those in ``old``."""
    matches: dict[int, int] = {}
    gaps = [(range(len(old)), range(len(new)))]
    while gaps:
        old_gap, new_gap = gaps.pop()
        while old_gap and new_gap and old[old_gap[0]] == new[new_gap[0]]:
            matches[new_gap[0]] = old_gap[0]
            old_gap, new_gap = old_gap[1:], new_gap[1:]
        while old_gap and new_gap and old[old_gap[-1]] == new[new_gap[-1]]:
            matches[new_gap[-1]] = old_gap[-1]
            old_gap, new_gap = old_gap[:-1], new_gap[:-1]
        if (
            old_gap
            and new_gap
            and (
                anchors := _find_anchors(
                    _unique_line_positions(old, old_gap),
                    _unique_line_positions(new, new_gap),
                )
            )
        ):
            matches.update(anchors)
            bounds = [
                (new_gap.start - 1, old_gap.start - 1),
                *anchors,
                (new_gap.stop, old_gap.stop),
            ]
            for (j, i), (next_j, next_i) in zip(bounds, bounds[1:]):
                gaps.append((range(i + 1, next_i), range(j + 1, next_j)))
    return matches


def find_common_blocks(old: Sequence[int], new: Sequence[int]) -> Iterator[range]:
    """Yield the index ranges of maximal runs in ``new`` that also appear in ``old``.

    The alignment preserves order on both sides, so it misses moved or repeated blocks. Those are
    anchored at the first occurrence of their first line in ``old``.
    """
    matches = patience_matches(old, new)
    first_index = {line: i for i, line in reversed(list(enumerate(old)))}
    stop = offset = 0
    for j, line in enumerate(new):
        if line not in first_index or (
            j < stop and matches.get(j, j + offset) == j + offset
        ):
            continue
        offset = matches.get(j, first_index[line]) - j
        start = stop = j
        while (
            min(start, start + offset) > 0 and new[start - 1] == old[start - 1 + offset]
        ):
            start -= 1
        while (
            stop < min(len(new), len(old) - offset) and new[stop] == old[stop + offset]
        ):
            stop += 1
        yield range(start, stop)


def _unique_line_positions(lines: Sequence[int], positions: range) -> dict[int, int]:
    position_by_line: dict[int, int] = {}
    for position in positions:
        position_by_line[lines[position]] = (
            -1 if lines[position] in position_by_line else position
        )
    return {
        line: position for line, position in position_by_line.items() if position >= 0
    }


def _find_anchors(old: dict[int, int], new: dict[int, int]) -> list[tuple[int, int]]:
    """Find the longest common subsequence of unique lines using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for line, j in new.items():
        if (i := old.get(line)) is not None:
            pile = bisect_left(pile_tops, i)
            pile_tops[pile : pile + 1] = [i]
            chains[pile : pile + 1] = [((j, i), chains[pile - 1] if pile else None)]
    anchors = []
    chain = chains[-1] if chains else None
    while chain:
        anchor, chain = chain
        anchors.append(anchor)
    return anchors[::-1]
