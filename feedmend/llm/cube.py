"""The cube method for balanced sampling (Deville and Tillé, 2004), vectorised over groups of documents.

The inclusion probabilities form a point in the unit cube, and each vertex is a sample. Each step moves the point in a
direction that preserves the balancing totals, until another probability reaches 0 or 1. The sign of the step is drawn
so that every probability is unchanged in expectation. With two totals, such a direction exists for any three documents.
"""

from collections.abc import Callable
from itertools import count

import numpy as np

from feedmend.llm.arrays import find_equal_runs, mix64, concat_ranges

# Probabilities this close to 0 or 1 are rounded to absorb floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    groups: np.ndarray, sizes: np.ndarray, probs: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Resolve all but at most two probabilities per group to 0 or 1, preserving its expected document and word counts.

    Each group's documents must be contiguous. ``seeds`` holds a random 64-bit integer per document.
    """

    def balance_documents_and_words(triple_sizes: np.ndarray) -> np.ndarray:
        directions = np.cross(np.ones(3), triple_sizes)
        directions[~directions.any(axis=1)] = 1, -1, 0
        return directions

    return _random_walk(groups, sizes, probs, seeds, 3, balance_documents_and_words)


def run_landing_phase(
    groups: np.ndarray, sizes: np.ndarray, probs: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Resolve all but at most one probability per group, preserving its expected word count but not document count."""

    def balance_words(pair_sizes: np.ndarray) -> np.ndarray:
        directions = pair_sizes[:, ::-1] * [1.0, -1.0]
        directions[~directions.any(axis=1)] = 1, -1
        return directions

    return _random_walk(groups, sizes, probs, mix64(seeds), 2, balance_words)


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Map each seed to a uniform float in [0, 1)."""
    return (mix64(seeds) >> 11) / 2.0**53


def _random_walk(
    groups: np.ndarray,
    sizes: np.ndarray,
    probs: np.ndarray,
    seeds: np.ndarray,
    subset_size: int,
    null_direction: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Update disjoint subsets of undecided documents in parallel until no group has ``subset_size`` of them left."""
    probs = probs.astype(float)
    for iteration in count(1):
        undecided = np.flatnonzero(is_undecided(probs))
        starts, lengths = find_equal_runs(groups[undecided])
        subsets = undecided[
            concat_ranges(starts, lengths - lengths % subset_size)
        ].reshape(-1, subset_size)
        if not len(subsets):
            return probs
        current = probs[subsets]
        directions = null_direction(sizes[subsets].astype(float))
        forward_step = _max_step_size(current, directions)
        backward_step = _max_step_size(current, -directions)
        counters = concat_ranges(np.zeros_like(starts), lengths // subset_size) + (
            iteration << 40
        )
        is_forward = (
            uniform(seeds[subsets[:, 0]] + mix64(counters))
            * (forward_step + backward_step)
            < backward_step
        )
        updated = (
            current
            + np.where(is_forward, forward_step, -backward_step)[:, None] * directions
        )
        probs[subsets] = np.where(
            np.minimum(updated, 1 - updated) < _ROUNDING_TOLERANCE,
            np.rint(updated),
            updated,
        )


def _max_step_size(probs: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return the largest step along each subset's direction that keeps its probabilities within [0, 1]."""
    slack = np.where(directions > 0, 1 - probs, probs)
    return np.divide(
        slack,
        np.abs(directions),
        out=np.full(slack.shape, np.inf),
        where=directions != 0,
    ).min(axis=1)
