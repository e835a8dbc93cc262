"""Build suffix arrays by prefix doubling and find maximal repeats from longest common prefix (LCP) intervals."""

import numpy as np

from feedmend.llm.arrays import key_change_mask


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (each suffix's common prefix length with its sorted predecessor).

    The last symbol must be unique. Each pass doubles the compared prefix length and sorts only the suffixes that are
    still tied. In natural-language text, the number of ties drops quickly.
    """
    size, order = len(symbols), np.argsort(symbols)
    tied = np.arange(size)
    keys = symbols[order]
    ranks = np.empty(size, np.int32)
    ranks_by_level: list[np.ndarray] = []
    while len(tied):
        is_run_start = key_change_mask(keys)
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        suffixes = order[tied]
        keys = (
            ranks[suffixes].astype(np.int64) * size
            + ranks[suffixes + (1 << len(ranks_by_level))]
        )
        key_order = np.argsort(keys)
        order[tied], keys = suffixes[key_order], keys[key_order]
        ranks_by_level.append(ranks.copy())

    # Equal ranks at level j imply a common prefix of 2**j symbols, so the LCP is computed bit by bit.
    match_indexes = np.flatnonzero(~key_change_mask(symbols[order]))
    current = order[match_indexes]
    previous = order[match_indexes - 1]
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        step = (ranks[current] == ranks[previous]) * (1 << level)
        current = current + step
        previous = previous + step
    lcp = np.zeros(size, np.int64)
    lcp[match_indexes] = current - order[match_indexes]
    return order, lcp


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of repeated spans that are not contained in a longer repeated span."""
    order, lcp = suffix_array(symbols)
    # The depth of a suffix's innermost LCP interval is the larger of its LCPs with the two adjacent suffixes.
    depth = np.empty(len(symbols), np.int64)
    depth[order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((depth > 0) & (depth >= np.roll(depth, 1)))
    return starts, depth[starts]
