"""Bin packing by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

The algorithm needs only a histogram of item lengths, so its running time and plan size depend on
the bin capacity and not on the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern used for ``bins`` bins; ``items`` maps each length to its count per bin."""

    items: Counter[int]
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> Iterator[BinPattern]:
    """Yield bin patterns, each with the longest remaining item and the subset minimizing slack.

    Counts only decrease, so a pattern stays optimal while enough items remain, and is repeated as
    often as possible. That leaves one of its lengths with fewer items than fit in a bin and with
    less than half its count, so there are at most ``capacity * log2(2 * capacity)`` patterns.
    """
    remaining = Counter(dict(sorted(counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        items = Counter([longest, *best_subset_sum(remaining, capacity - longest)])
        remaining[longest] += 1
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in items.items()
        )
        for length, per_bin in items.items():
            remaining[length] -= per_bin * num_bins
            if not remaining[length]:
                del remaining[length]
        yield BinPattern(items, num_bins)


def best_subset_sum(counts: Mapping[int, int], capacity: int) -> list[int]:
    """Return the items with the largest total up to ``capacity``, using subset-sum on a bitset.

    Bit ``s`` is set if a subset of the items so far sums to ``s``. Ties go to the subset found
    first, so passing lengths in descending order saves the short items for later bins.
    """
    capacity_mask = (2 << capacity) - 1
    items = (
        length
        for length, count in counts.items()
        for _ in range(min(count, capacity // length))
    )
    reachable, steps = 1, []
    for length in items:
        steps.append((length, reachable))
        reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total, chosen = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            chosen.append(length)
            total -= length
    return chosen
