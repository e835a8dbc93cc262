"""Approximate matching of passages in texts, filtered by the q-gram lemma.

If ``w`` characters of a passage are within ``k`` edits of a substring of a text, then the two share at least
``w + 1 - q * (k + 1)`` q-grams, and these lie on ``k + 1`` neighbouring diagonals (Jokinen and Ukkonen, 1991). Shared
q-grams are therefore counted in bands of ``2 * (k + 1)`` diagonals that overlap by half. Only passage windows that
reach the threshold in some band are verified, using banded alignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from feedmend.llm.arrays import (
    key_change_mask,
    find_equal_runs,
    odd_constants,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_by_size,
)

# Array size limits per step. Larger inputs are split into batches, never skipped.
_MAX_CHARS = 1 << 18
_MAX_HITS = 1 << 20
_MAX_WINDOWS = 1 << 16


@dataclass(frozen=True)
class MatchRule:
    """A text matches a passage if it contains any ``window`` consecutive characters of it, within ``max_edits`` edits.

    The default window is about thirteen words. A shorter passage must occur in full, with proportionally fewer edits.
    A passage under ``min_length`` characters has too few q-grams to filter by, and must match exactly.
    """

    window: int = 80
    max_edits: int = 6
    min_length: int = 32
    q: int = 8

    def __post_init__(self):
        lengths = np.arange(self.min_length, self.window + 1)
        if not len(lengths) or self.shared_grams(lengths).min() < 1:
            raise ValueError(
                "Every match must keep a q-gram intact: choose a smaller q, fewer edits or more length."
            )

    def edits_allowed(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self.max_edits // self.window

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that a window of each length shares with a match."""
        return lengths + 1 - self.q * (self.edits_allowed(lengths) + 1)


def normalise(text: str) -> str:
    """Lowercase the text, and trim and collapse whitespace."""
    return " ".join(text.lower().split())


class QGramIndex:
    """A hash table from q-grams to their positions in normalised passages. Collisions can only add candidates."""

    def __init__(self, passages: list[str], rule: MatchRule):
        self._rule = rule
        self._stride = rule.max_edits + 1
        self._lengths = np.array([len(passage) for passage in passages])
        self._windows = np.minimum(self._lengths, rule.window)
        self._needed = rule.shared_grams(self._windows)
        self._characters, self._starts = (
            _code_points("".join(passages)),
            lengths_to_offsets(self._lengths)[:-1],
        )
        self._slot_bits = min(len(self._characters).bit_length() + 4, 23)

        gram_counts = self._lengths - rule.q + 1
        positions = concat_ranges(self._starts, gram_counts)
        passage_ids = segment_ids(gram_counts)
        slots = self._slots(self._characters)[positions]
        slot_order = np.argsort(slots)
        self._posted_passages = passage_ids[slot_order].astype(np.int32)
        self._posted_places = (positions - self._starts[passage_ids])[
            slot_order
        ].astype(np.int32)
        posting_counts = np.bincount(slots, minlength=1 << self._slot_bits)
        self._occupied = posting_counts > 0
        self._slot_offsets = lengths_to_offsets(posting_counts).astype(np.int32)

    def search(self, texts: list[str]) -> np.ndarray:
        """Return the matches in normalised texts as three rows: text index, passage index and minimum edit distance."""
        # Passages contain no newlines, so no alignment crosses the padding and each belongs to the nearest text.
        padding = "\n" * (self._rule.window // 2 + 3 * self._stride)
        characters = _code_points(
            "".join(f"{padding}{text}{padding}" for text in texts)
        )
        text_ends = np.cumsum([len(text) + 2 * len(padding) for text in texts])
        matches = np.hstack(
            [
                np.empty((3, 0), np.int64),
                *self._search_range(characters, text_ends, 0, len(characters)),
            ]
        )
        matches = matches[:, np.lexsort(matches[::-1])]
        return np.ascontiguousarray(matches[:, key_change_mask(matches[0], matches[1])])

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(characters) - self._rule.q + 1, 0), np.uint32)
        for offset, weight in enumerate(
            odd_constants(self._rule.q, seed=2).astype(np.uint32)
        ):
            hashes += characters[offset : offset + len(hashes)] * weight
        return hashes >> 32 - self._slot_bits

    def _search_range(
        self, characters: np.ndarray, text_ends: np.ndarray, low: int, high: int
    ) -> Iterator[np.ndarray]:
        max_match_length = self._rule.window + self._rule.max_edits
        can_split = high - low > 4 * max_match_length
        hits = (
            None
            if can_split and high - low > _MAX_CHARS
            else self._hits(characters, low, high, can_split)
        )
        if hits is None:
            middle = (low + high) // 2
            yield from self._search_range(
                characters, text_ends, low, middle + max_match_length
            )
            yield from self._search_range(characters, text_ends, middle, high)
        else:
            for windows in self._promising_windows(*hits):
                yield self._verify(characters, text_ends, *windows)

    def _hits(
        self, characters: np.ndarray, low: int, high: int, enforce_limit: bool
    ) -> tuple | None:
        """Return the passage index, position in the passage and diagonal of every shared q-gram.

        Returns None if ``enforce_limit`` is set and there are more than ``_MAX_HITS`` hits.
        """
        slots = self._slots(characters[low:high])
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots[positions]
        posting_starts = self._slot_offsets.take(slots)
        counts = self._slot_offsets.take(slots + 1) - posting_starts
        if enforce_limit and counts.sum() > _MAX_HITS:
            return None
        postings = concat_ranges(posting_starts, counts)
        offsets = self._posted_places[postings]
        return (
            self._posted_passages[postings].astype(np.int64),
            offsets,
            np.repeat(low + positions, counts) - offsets,
        )

    def _promising_windows(
        self, passages: np.ndarray, places: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the passage, start, lowest diagonal and q-gram count of windows that meet the threshold in a band."""
        # A band's key packs its passage index and the lower of its two strips of diagonals.
        strips = passages << 32 | diagonals // self._stride + (1 << 31)
        sorted_strips = np.sort(strips)
        run_starts, counts = find_equal_runs(sorted_strips)
        # At least one of a band's two strips must contain half of the required hits.
        dense_strips = sorted_strips[run_starts][
            2 * counts >= self._needed[sorted_strips[run_starts] >> 32]
        ]
        bands = np.union1d(dense_strips - 1, dense_strips)
        totals = np.searchsorted(sorted_strips, bands + 2) - np.searchsorted(
            sorted_strips, bands
        )
        bands = bands[totals >= self._needed[bands >> 32]]
        if not len(bands):
            return

        relevant = np.isin(passages, bands >> 32, kind="table")
        hit_bands = np.concatenate([strips[relevant], strips[relevant] - 1])
        positions = np.tile(places[relevant], 2)
        hit_band_idx = np.searchsorted(bands, hit_bands).clip(max=len(bands) - 1)
        hits = np.sort(
            (hit_band_idx << 32 | positions)[bands[hit_band_idx] == hit_bands]
        )
        hits = hits[key_change_mask(hits)]

        band_passages = bands >> 32
        min_diagonals = ((bands & 0xFFFFFFFF) - (1 << 31)) * self._stride
        run_starts, counts = find_equal_runs(hits >> 32)
        widths = self._windows[band_passages]
        min_starts = np.maximum(
            (hits[run_starts] & 0xFFFFFFFF) + self._rule.q - widths, 0
        )
        max_starts = np.minimum(
            hits[run_starts + counts - 1] & 0xFFFFFFFF,
            self._lengths[band_passages] - widths,
        )
        window_counts = max_starts - min_starts + 1
        for batch in slice_by_size(window_counts, _MAX_WINDOWS):
            band_idx = batch.start + segment_ids(window_counts[batch])
            start = concat_ranges(min_starts[batch], window_counts[batch])
            keys = band_idx << 32 | start
            gram_counts = hits.searchsorted(
                keys + widths[band_idx] - self._rule.q, "right"
            ) - hits.searchsorted(keys)
            mask = gram_counts >= self._needed[band_passages[band_idx]]
            yield band_passages[band_idx[mask]], start[mask], min_diagonals[
                band_idx[mask]
            ], gram_counts[mask]

    def _verify(
        self, characters, text_ends, passages, starts, min_diagonals, gram_counts
    ) -> np.ndarray:
        """Align the window with the most hits per text-passage pair, and the rest only if it is not an exact match."""
        texts = np.searchsorted(
            text_ends,
            starts + min_diagonals + self._stride + self._windows[passages] // 2,
            "right",
        )
        order = np.lexsort((-gram_counts, passages, texts))
        texts = texts[order]
        passages = passages[order]
        starts = starts[order]
        min_diagonals = min_diagonals[order]
        is_best = key_change_mask(texts, passages)
        edits = np.full(len(texts), self._rule.window)
        edits[is_best] = self._align(
            characters, passages[is_best], starts[is_best], min_diagonals[is_best]
        )
        is_pending = ~is_best & (edits[is_best] > 0)[np.cumsum(is_best) - 1]
        edits[is_pending] = self._align(
            characters,
            passages[is_pending],
            starts[is_pending],
            min_diagonals[is_pending],
        )
        return np.stack([texts, passages, edits])[
            :, edits <= self._rule.edits_allowed(self._windows[passages])
        ]

    def _align(
        self,
        characters: np.ndarray,
        passages: np.ndarray,
        starts: np.ndarray,
        min_diagonals: np.ndarray,
    ):
        """Return each window's minimum edit distance to any substring of the text within its band."""
        widths = self._windows[passages]
        sources = self._starts[passages] + starts
        steps = np.arange(2 * self._stride, dtype=np.int32)[:, None]
        targets = starts + min_diagonals + steps
        costs = np.zeros(targets.shape, np.int32)
        edits = np.zeros(len(widths), np.int32)
        for offset in range(widths.max(initial=0)):
            expected = self._characters.take(sources + offset, mode="clip")
            next_costs = costs + (
                characters.take(targets + offset, mode="clip") != expected
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - steps) + steps
            if (complete := widths == offset + 1).any():
                edits[complete] = costs[:, complete].min(axis=0)
        return edits


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
