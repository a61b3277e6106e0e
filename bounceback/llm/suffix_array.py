"""A word-level suffix array for one shard, with vectorized multi-pattern search.

Words are encoded as positive integers. ``STOP`` is a sentinel for anything that cannot be part of
a match: the end of a text, or a word that appears in no pattern.
"""

from typing import NamedTuple

import numpy as np

from bounceback.llm.arrays import is_run_start

STOP = 0


class Occurrences(NamedTuple):
    """Suffix array ranges whose common prefix with a ``pattern`` is exactly ``length`` words."""

    pattern: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray


class SuffixArray(NamedTuple):
    """A shard's ``words``, and the positions of its non-``STOP`` words in suffix order."""

    words: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, depth: int) -> "SuffixArray":
        """Sort suffixes by at least their first ``depth`` words. The last word must be ``STOP``.

        Uses prefix doubling, re-sorting only the suffixes that are still tied. Every ``STOP`` has
        a unique rank below all words, so no comparison reads past one.
        """
        rank = np.arange(-len(words), 0)
        suffixes = np.flatnonzero(words != STOP)
        tied = np.arange(len(suffixes))
        keys = words[suffixes]
        prefix_length = 1
        while len(tied):
            order = np.argsort(keys)
            suffixes[tied] = reordered = suffixes[tied[order]]
            is_group_start = is_run_start(keys[order])
            rank[reordered] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
            if prefix_length >= depth:
                break
            still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            tied = tied[still_tied]
            reordered = reordered[still_tied]
            keys = rank[reordered] * 2 * len(words) + rank[reordered + prefix_length]
            prefix_length *= 2
        return cls(words, suffixes)

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Occurrences:
        """Find all matches of at least the first ``min_lengths[i]`` words of ``patterns[starts[i]:]``.

        A pattern ends at the next ``STOP``. Binary search narrows its range one word at a time,
        and the suffixes excluded on either side match the pattern up to that word.
        """
        matches = [np.zeros((4, 0), np.int64)]
        active, length = np.arange(len(starts)), 0
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.suffixes))
        while len(active):
            word = patterns[starts[active] + length]
            next_low = self._first_at_least(word, length, low, high)
            next_high = np.where(
                word == STOP,
                next_low,
                self._first_at_least(word + 1, length, next_low, high),
            )
            for bounds in ((low, next_low), (next_high, high)):
                excluded = np.stack([active, *bounds, np.full_like(active, length)])
                matches.append(
                    excluded[
                        :, (bounds[0] < bounds[1]) & (length >= min_lengths[active])
                    ]
                )
            is_active = next_low < next_high
            active = active[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length = length + 1
        return Occurrences(*np.concatenate(matches, axis=1))

    def _first_at_least(
        self, word: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.words[self.suffixes[middle] + depth] < word[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low
