"""Compute a sequence packing plan from a histogram of item lengths.

All combinations of a few lengths that fill a sequence exactly are enumerated. Non-negative least
squares (NNLS) finds the repeat counts that best match the histogram (Krell et al., "Efficient
Sequence Packing without Cross-contamination", 2021). The counts are rounded, and the remaining
items are packed greedily. The cost depends on the sequence length, not on the number of items.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

DEFAULT_DEPTH = 3

_TOLERANCE = 1e-9


class Pattern(NamedTuple):
    """The item lengths packed into one sequence, and the number of sequences packed that way."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packing(histogram: np.ndarray, depth: int = DEFAULT_DEPTH) -> list[Pattern]:
    """Return packing patterns that cover exactly the items in the histogram.

    ``histogram[n]`` counts the items of length n, from 0 (always empty) to the sequence capacity.
    """
    capacity = len(histogram) - 1
    combinations = np.array(
        list(iter_exact_fit_combinations(capacity, depth, capacity))
    )
    repeats = solve_repeats(combinations, histogram)
    remaining = histogram.copy()
    patterns = []
    selected = np.flatnonzero(np.rint(repeats))
    for index in selected[np.argsort(-repeats[selected], kind="stable")]:
        lengths = tuple(length for length in combinations[index].tolist() if length)
        patterns.append(_consume_pattern(remaining, lengths, round(repeats[index])))
    while remaining.any():
        patterns.append(
            _consume_pattern(
                remaining, _fill_longest_first(remaining), int(remaining.max())
            )
        )
    return [pattern for pattern in patterns if pattern.repeats]


def iter_exact_fit_combinations(
    total: int, depth: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of ``depth`` lengths that sum to ``total``.

    Each length is at most ``max_length``; 0 marks an empty slot.
    """
    if depth == 0:
        yield ()
        return
    for first in range(-(-total // depth), min(total, max_length) + 1):
        for rest in iter_exact_fit_combinations(total - first, depth - 1, first):
            yield first, *rest


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return the non-negative repeat counts that minimize squared error against the histogram.

    Uses the Lawson-Hanson active-set method, whose solution has no more combinations than there
    are lengths. The design matrix is never materialized, since its columns are sparse.
    """
    scale = max(histogram.max(), 1)
    target = histogram / scale
    active_set = _ActiveSet(combinations, target)
    coeffs = np.empty(0)
    # Converges in about one iteration per length; the cap guards against round-off error.
    for _ in range(10 * len(histogram)):
        gain = (target - active_set.items(coeffs))[combinations.T].sum(axis=0)
        gain[active_set.members] = 0
        if gain.max() <= _TOLERANCE or not active_set.add(int(gain.argmax())):
            break
        coeffs = np.append(coeffs, 0.0)
        while (is_negative := (solution := active_set.least_squares()) < 0).any():
            step_sizes = np.full(len(solution), np.inf)
            step_sizes[is_negative] = (
                coeffs[is_negative] / (coeffs - solution)[is_negative]
            )
            blocking_index = int(step_sizes.argmin())
            new_coeffs = np.maximum(
                coeffs + step_sizes[blocking_index] * (solution - coeffs), 0
            )
            coeffs = np.delete(new_coeffs, blocking_index)
            active_set.remove(blocking_index)
        coeffs = solution
    repeats = np.zeros(len(combinations))
    repeats[active_set.members] = coeffs * scale
    return repeats


class _ActiveSet:
    """The active combinations and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, combinations: np.ndarray, target: np.ndarray):
        self._combinations = combinations
        self._wanted = target
        self._inverse = np.empty((0, 0))
        self.members = np.empty(0, int)

    def items(self, coeffs: np.ndarray) -> np.ndarray:
        """Return the length histogram of the active combinations, weighted by ``coeffs``."""
        return self._histogram(self._combinations[self.members], coeffs)

    def least_squares(self) -> np.ndarray:
        """Return the unconstrained least-squares coefficients of the active combinations."""
        return self._solve(self._wanted)

    def add(self, index: int) -> bool:
        """Add a combination, or return False if it is linearly dependent on the active set."""
        column = self._histogram(self._combinations[[index]], np.ones(1))
        projection_coeffs = self._solve(column)
        schur_complement = column @ (column - self.items(projection_coeffs))
        if schur_complement <= _TOLERANCE:
            return False
        direction = np.append(projection_coeffs, -1.0)
        new_inverse = np.outer(direction / schur_complement, direction)
        new_inverse[:-1, :-1] += self._inverse
        self._inverse, self.members = new_inverse, np.append(self.members, index)
        return True

    def remove(self, position: int) -> None:
        """Remove the combination at ``position`` in the active set."""
        keep_mask = np.arange(len(self.members)) != position
        pivot_row = self._inverse[position, keep_mask]
        correction = np.outer(pivot_row / self._inverse[position, position], pivot_row)
        self._inverse = self._inverse[keep_mask][:, keep_mask] - correction
        self.members = self.members[keep_mask]

    def _solve(self, target: np.ndarray) -> np.ndarray:
        products = target[self._combinations[self.members]].sum(axis=1)
        return np.einsum("ij,j->i", self._inverse, products)

    def _histogram(self, combinations: np.ndarray, coeffs: np.ndarray) -> np.ndarray:
        weights = np.repeat(coeffs, combinations.shape[1])
        counts = np.bincount(combinations.ravel(), weights, len(self._wanted))
        counts[0] = 0
        return counts


def _consume_pattern(
    remaining: np.ndarray, lengths: tuple[int, ...], max_repeats: int
) -> Pattern:
    """Subtract a pattern from ``remaining`` in place as often as possible, up to ``max_repeats``."""
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    repeats = min(max_repeats, int((remaining[unique_lengths] // counts).min()))
    remaining[unique_lengths] -= counts * repeats
    return Pattern(lengths, repeats)


def _fill_longest_first(remaining: np.ndarray) -> tuple[int, ...]:
    free_capacity, lengths = len(remaining) - 1, []
    for length in np.flatnonzero(remaining)[::-1].tolist():
        if length <= free_capacity:
            n_items = min(int(remaining[length]), free_capacity // length)
            lengths += [length] * n_items
            free_capacity -= length * n_items
    return tuple(lengths)
