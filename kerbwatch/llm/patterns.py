"""Plan sequence packing from the histogram of piece lengths alone, using non-negative least squares.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
A *pattern* lists the piece lengths in one sequence. Planning cost depends on the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

# The fit converges when no pattern's residual, summed over its lengths, exceeds this.
TOLERANCE = 1e-3


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all zero-padded patterns of up to three observed lengths that fill a sequence exactly."""
    capacity = len(histogram) - 1
    is_usable = histogram > 0
    is_usable[0] = True
    lengths = np.flatnonzero(is_usable)
    shortest, middle = np.meshgrid(
        lengths[3 * lengths <= capacity], lengths[2 * lengths <= capacity]
    )
    longest = capacity - shortest - middle
    is_valid = (shortest <= middle) & (middle <= longest) & is_usable[longest]
    return np.column_stack((longest[is_valid], middle[is_valid], shortest[is_valid]))


class _LeastSquares:
    """Unconstrained least squares over an active set of patterns, using inverse Gram matrix updates."""

    def __init__(self, target: np.ndarray):
        self.target = target
        self.patterns = np.empty((0, 3), np.int64)
        self._room = np.zeros((len(target), len(target)))

    @property
    def _inverse(self) -> np.ndarray:
        return self._room[: len(self.patterns), : len(self.patterns)]

    def residual(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of unassigned pieces of each length; always zero for the padding length."""
        residual = self.target - np.bincount(
            self.patterns.ravel(), counts.repeat(3), len(self.target)
        )
        residual[0] = 0
        return residual

    def solve(self, estimate: np.ndarray) -> np.ndarray:
        """Solve for the optimal pattern counts by refining ``estimate``, so rounding errors do not accumulate."""
        return estimate + self._inverse @ self.residual(estimate)[self.patterns].sum(
            axis=1
        )

    def add(self, pattern: np.ndarray) -> bool:
        """Add a pattern unless it is linearly dependent on the active set. Return whether it was added."""
        column = np.bincount(pattern, pattern > 0, len(self.target))
        inner_products = column[self.patterns].sum(axis=1)
        direction = np.append(self._inverse @ inner_products, -1)
        schur_complement = column @ column - inner_products @ direction[:-1]
        if schur_complement < 1e-8:
            return False
        self.patterns = np.vstack((self.patterns, pattern))
        self._inverse[-1] = self._inverse[:, -1] = 0
        self._inverse[:] += np.outer(direction, direction / schur_complement)
        return True

    def remove(self, index: int) -> None:
        """Remove the pattern at ``index`` and move the last pattern into its position."""
        inverse = self._inverse
        inverse -= np.outer(inverse[index], inverse[index] / inverse[index, index])
        inverse[index] = inverse[-1]
        inverse[:, index] = inverse[:, -1]
        self.patterns[index] = self.patterns[-1]
        self.patterns = self.patterns[:-1]


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active patterns and their positive counts that best fit the histogram.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are
    lengths, so rounding the counts leaves few pieces unassigned, regardless of corpus size.
    """
    solver = _LeastSquares(histogram.astype(float))
    counts = np.empty(0)
    columns = patterns.T.copy()
    tolerance = max(TOLERANCE, 1e-9 * histogram.max())
    for _ in range(10 * len(histogram) if len(patterns) else 0):
        gains = solver.residual(counts).take(columns).sum(axis=0)
        if gains.max() <= tolerance or not solver.add(patterns[gains.argmax()]):
            break
        counts = np.append(counts, 0)
        while (
            infeasible := np.flatnonzero((solution := solver.solve(counts)) < 0)
        ).size:
            steps = counts[infeasible] / (counts[infeasible] - solution[infeasible])
            counts = np.maximum(counts + steps.min() * (solution - counts), 0)
            index = infeasible[steps.argmin()]
            solver.remove(index)
            counts[index] = counts[-1]
            counts = counts[:-1]
        counts = solution
    return solver.patterns, counts


def pack_best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, filling all sequences with the same pattern at once."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Pattern, int]] = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, pattern, count = bins.pop(bisect_left(bins, (length,)))
            pieces_per_bin = min(remaining, free_space // length)
            n_filled = min(count, remaining // pieces_per_bin)
            insort(
                bins,
                (
                    free_space - pieces_per_bin * length,
                    pattern + (length,) * pieces_per_bin,
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(bins, (free_space, pattern, count - n_filled))
            remaining -= pieces_per_bin * n_filled
    plan = Counter()
    for _, pattern, count in bins:
        plan[pattern] += count
    del plan[()]
    return plan


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the sequence count per pattern needed to hold exactly ``histogram[length]`` pieces of each length.

    The fitted counts are rounded down and capped by the available pieces. Patterns with long pieces,
    which are the hardest to place, are allocated first. The remainder is packed by best-fit decreasing.
    """
    patterns, fitted_counts = fit_pattern_counts(
        enumerate_full_patterns(histogram), histogram
    )
    plan, remaining = Counter(), histogram.copy()
    for padded_pattern, fitted_count in sorted(
        zip(patterns.tolist(), fitted_counts + TOLERANCE), reverse=True
    ):
        required = Counter(filter(None, padded_pattern))
        count = min(
            int(fitted_count),
            *(int(remaining[length]) // copies for length, copies in required.items()),
        )
        plan[tuple(required.elements())] = count
        remaining[list(required)] -= count * np.array(list(required.values()))
    return plan + pack_best_fit_decreasing(remaining)
