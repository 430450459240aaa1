"""Online detection of runs (maximal repetitions) using square catchers on dyadic blocks (after Kosolobov, 2015).

Every run starts with a square (tandem repeat): the same ``period`` words twice in a row. Whenever the input completes
an aligned block of 1, 2, 4, ... words, a catcher is registered to detect that block recurring two to four block lengths
later. The first half of a square always contains a block of the matching size within one block of its end, so every
square is detected.

A catcher is triggered when the last word of its block is appended. It then compares the current suffix with the words
ending at its block to compute how many more words would complete a square. Once a square is found, each matching word
forms another square of the same period and extends the run. Only a few catchers of each size are active at once, and
each comparison takes constant time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Spans of up to this many words are compared directly. Longer spans are compared by polynomial hashes modulo a prime.
DIRECT_WORDS = 16
HASH_MODULUS = (1 << 89) - 1
HASH_BASE = 3**55


class Run(NamedTuple):
    """A span of ``length`` words that begins at ``start`` and repeats every ``period`` words."""

    start: int
    length: int
    period: int


def detect_runs(stream: Iterable[int]) -> Iterator[Run]:
    """Yield each run in a stream of word codes, with its smallest period, as soon as the run ends."""
    buffer = _HashedWordBuffer()
    words = buffer.words
    # Word -> end offsets of the blocks ending in it. The largest block ending at ``end`` has ``end & -end`` words.
    catchers: dict[int, list[int]] = {}
    # Buffer length -> periods whose square would be complete at that length.
    pending_periods: dict[int, list[int]] = {}
    # Period -> start offset of the run that extends to the latest word.
    active_runs: dict[int, int] = {}

    def check_period(period: int) -> None:
        for active_period, start in active_runs.items():
            if period % active_period == 0 and start <= len(words) - period:
                return
        words_needed = buffer.short_of_square(period)
        if words_needed:
            pending_periods.setdefault(len(words) + words_needed, []).append(period)
        elif words_needed == 0 and words[-period:] == words[-2 * period : -period]:
            active_runs[period] = len(words) - 2 * period

    for num_words, word in enumerate(stream, 1):
        if active_runs:
            for period in [period for period in active_runs if words[-period] != word]:
                start = active_runs.pop(period)
                yield Run(start, len(words) - start, period)
        words.append(word)
        for period in pending_periods.pop(num_words, ()):
            check_period(period)
        active_ends = [num_words]
        for end in catchers.get(word, ()):
            if num_words - end < 4 * (end & -end):
                active_ends.append(end)
                check_period(num_words - end)
        catchers[word] = active_ends
    yield from (
        Run(start, len(words) - start, period) for period, start in active_runs.items()
    )


class _HashedWordBuffer:
    """Buffer of the ``words`` read so far. Prefix hashes are computed lazily, when a long match needs them."""

    def __init__(self) -> None:
        self.words: list[int] = []
        self._prefixes, self._powers = [0], [1]

    def short_of_square(self, period: int) -> int | None:
        """Return the number of words needed to complete a square of this period, or None if it is a block or more."""
        block_size = max(1 << period.bit_length() >> 2, 1)
        if not self._repeats(period, period - block_size + 1):
            return None
        return bisect_left(
            range(block_size - 1), True, key=lambda n: self._repeats(period, period - n)
        )

    def _repeats(self, period: int, width: int) -> bool:
        """Return whether the last ``width`` words match the words one ``period`` earlier."""
        words = self.words
        direct_width = min(width, DIRECT_WORDS)
        if (
            period + width > len(words)
            or words[-direct_width:] != words[-direct_width - period : -period]
        ):
            return False
        return width == direct_width or self._hash(len(words), width) == self._hash(
            len(words) - period, width
        )

    def _hash(self, end: int, width: int) -> int:
        prefix_hashes = self._prefixes
        powers = self._powers
        for word in self.words[len(prefix_hashes) - 1 : end]:
            prefix_hashes.append((prefix_hashes[-1] * HASH_BASE + word) % HASH_MODULUS)
            powers.append(powers[-1] * HASH_BASE % HASH_MODULUS)
        return (
            prefix_hashes[end] - prefix_hashes[end - width] * powers[width]
        ) % HASH_MODULUS
