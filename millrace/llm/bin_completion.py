"""Bin packing using best-fit decreasing, improved by bin-completion branch and bound.

The search fills one bin at a time, starting with the largest remaining item. It branches over that bin's undominated
completions, fullest first, and prunes a branch once its waste rules out beating the incumbent (Korf, "An improved
algorithm for optimal bin packing", 2003).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bins = list[list[int]]

_FIRST_STEPS_PER_BAND = 2_000


def pack_lengths(lengths: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack ``lengths``, each between 1 and ``capacity``, into bins.

    The result never uses more bins than best-fit decreasing, and is optimal if the search ends within ``max_steps``.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    return (
        incumbent
        if len(incumbent) == min_bins
        else _BinCompletionSearch(lengths, capacity, max_steps).improve(
            incumbent, min_bins
        )
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the fullest bin with enough residual capacity."""
    residuals = []
    bins_by_residual = defaultdict(list)
    bins = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(residuals, length)
        if idx == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        target_bin.append(length)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(target_bin)
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound: items over ``capacity - k`` cannot share a bin with items of ``k`` or more."""
    counts = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, (capacity + 1) // 2 + 1)
    n_large_items = cum_counts[-1] - cum_counts[capacity - k]
    shared_volume = cum_volume[capacity - k] - cum_volume[k - 1]
    return int(
        max(
            (n_large_items - (-shared_volume // capacity)).max(),
            cum_counts[-1] - cum_counts[capacity // 2],
        )
    )


class _BinCompletionSearch:
    """Depth-first search over a shared pool of unpacked items. A suspended branch keeps its items out of the pool."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._volume = sum(lengths)
        self._steps_left = max_steps
        self._counts = Counter(lengths)
        self._sizes = sorted(self._counts)
        self._steps_per_band = _FIRST_STEPS_PER_BAND
        self._is_exhausted = False

    def improve(self, incumbent: Bins, min_bins: int) -> Bins:
        """Search until ``min_bins`` is reached, every completion has been tried, or the step budget runs out.

        Each waste band has a step limit so it cannot use the whole budget. If one is cut short, the search then
        restarts with the limit doubled.
        """
        while (
            not self._is_exhausted
            and self._steps_left > 0
            and len(incumbent) > min_bins
        ):
            self._is_exhausted = True
            incumbent = self._descend(incumbent, min_bins)
            self._steps_per_band *= 2
        return incumbent

    def _descend(self, incumbent: Bins, min_bins: int) -> Bins:
        def get_waste_budget() -> int:
            return (len(incumbent) - 1) * self._capacity - self._volume

        stack = [(self._completions(get_waste_budget()), 0)]
        bins = []
        while stack and self._steps_left > 0 and len(incumbent) > min_bins:
            completions, parent_waste = stack[-1]
            del bins[len(stack) - 1 :]
            if (completed_bin := next(completions, None)) is None:
                stack.pop()
            elif (
                total_waste := parent_waste + self._capacity - sum(completed_bin)
            ) <= get_waste_budget():
                bins.append(completed_bin)
                if self._sizes:
                    stack.append(
                        (
                            self._completions(get_waste_budget() - total_waste),
                            total_waste,
                        )
                    )
                else:
                    incumbent = list(bins)
        return incumbent

    def _completions(self, max_waste: int) -> Iterator[list[int]]:
        """Yield undominated bins containing the largest item, by waste band: 0, 1 to 2, 3 to 6 and so on."""
        largest = self._sizes[-1]
        self._take(largest)
        residual, band_min = self._capacity - largest, 0
        while band_min <= min(max_waste, residual):
            band_max = min(2 * band_min, max_waste)
            for items in self._fillings(residual, band_min, band_max):
                yield [largest, *items]
            band_min = band_max + 1
        self._put_back(largest)

    def _fillings(
        self, residual: int, min_waste: int, max_waste: int
    ) -> Iterator[list[int]]:
        """Yield undominated item sets that fill ``residual`` within a waste band, trying larger items first."""
        selected = []
        max_size = residual
        is_new_node = True
        for _ in range(self._steps_per_band + residual):
            self._steps_left -= 1
            if (
                is_new_node
                and residual <= max_waste
                and not self._is_dominated(selected, residual)
            ):
                yield selected
            size = self._next_size(
                min(max_size, residual - min_waste), residual, max_waste
            )
            if is_new_node := size is not None:
                self._take(size)
                selected.append(size)
                residual, max_size = residual - size, size
            elif selected:
                self._put_back(size := selected.pop())
                residual, max_size = residual + size, size - 1
            else:
                break
        else:
            self._is_exhausted = False
        for size in selected:
            self._put_back(size)

    def _next_size(self, max_size: int, residual: int, max_waste: int) -> int | None:
        """Return the largest item size up to ``max_size`` that completes the bin or leaves space for another item."""
        idx = bisect_right(self._sizes, max_size)
        if idx and residual - self._sizes[idx - 1] > max_waste:
            idx = bisect_right(self._sizes, min(max_size, residual - self._sizes[0]))
        return self._sizes[idx - 1] if idx else None

    def _is_dominated(self, items: list[int], waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace a smaller item or a subset with no larger sum."""
        single_sizes, subset_sums = {0}, set()
        for size in items:
            subset_sums |= {
                total + size for total in single_sizes | subset_sums if total
            }
            single_sizes.add(size)
        self._steps_left -= len(subset_sums)
        swap_ranges = [(total + 1, total + waste) for total in single_sizes] + [
            (total, total + waste) for total in subset_sums
        ]
        return any(
            bisect_left(self._sizes, low) < bisect_right(self._sizes, high)
            for low, high in swap_ranges
        )

    def _take(self, size: int) -> None:
        self._counts[size] -= 1
        if not self._counts[size]:
            del self._sizes[bisect_left(self._sizes, size)]

    def _put_back(self, size: int) -> None:
        if not self._counts[size]:
            insort(self._sizes, size)
        self._counts[size] += 1
