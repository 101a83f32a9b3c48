"""Sample suffixes that cover all substrings of a given length, and find duplicates from their sorted order.

A substring's *anchor* is its minimizer: the position in its first ``slack`` bytes where the next few bytes have the
lowest hash. This depends only on the substring, so identical substrings have their anchors at the same offset, while
about ``slack / 2`` consecutive substrings share one anchor. The suffix at an anchor, together with the preceding
bytes, represents all of those substrings.
"""

from bisect import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from starsmelt.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Texts,
    sliding_uint64,
    hash_slices,
    find_run_starts,
)
from starsmelt.llm.sorted_runs import common_prefix

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_NARROWING = 16


class Suffix(NamedTuple):
    """The bytes ``after`` an anchor and the reversed bytes ``before`` it, limited to the anchor's substrings.

    In periodic text, many consecutive anchors have identical surrounding bytes. ``last`` is the position of the last
    such anchor, and otherwise equals ``anchor``.
    """

    after: bytes
    before: bytes
    doc: int
    variant: int
    anchor: int
    last: int


@dataclass(frozen=True)
class Anchoring:
    """Selects an anchor within the first ``slack`` bytes of each substring of ``length`` bytes."""

    length: int
    slack: int

    @property
    def prefix(self) -> int:
        """Minimum common prefix length, in bytes, of the anchored suffixes of two identical substrings."""
        return self.length - self.slack + 1

    def anchors(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return each anchor's text index, the start and end of its substrings, its position and its prefix hash."""
        num_bytes = len(texts.data)
        minimizers = (
            (
                sliding_uint64(texts.data)[:num_bytes]
                & LOW_BYTE_MASKS[min(8, self.prefix)]
            )
            * GOLDEN_RATIO_64
        ) & ~_POSITION_MASK
        minimizers |= np.arange(num_bytes, dtype=np.uint64)
        window_size = 1
        while window_size < self.slack:
            step = min(window_size, self.slack - window_size)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            window_size += step

        starts = np.union1d(
            find_run_starts(minimizers), texts.offsets[texts.offsets < len(minimizers)]
        )
        rows = np.searchsorted(texts.offsets, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts, len(minimizers))[1:] + self.length - 1,
            texts.offsets[rows + 1],
        )
        is_full_length = ends - starts >= self.length
        anchors = (minimizers[starts[is_full_length]] & _POSITION_MASK).astype(np.int64)
        prefix_hashes = hash_slices(texts.data, anchors, anchors + self.prefix).view(
            np.int64
        )
        return (
            rows[is_full_length],
            starts[is_full_length],
            ends[is_full_length],
            anchors,
            prefix_hashes,
        )

    def narrower(self) -> "Anchoring":
        """Return an anchoring with less slack, whose longer prefixes distinguish more suffixes."""
        return Anchoring(self.length, max(1, self.slack // _NARROWING))

    def split(self, suffix: Suffix) -> Iterator[Suffix]:
        """Re-anchor the substrings of a suffix from a wider anchoring, moving back from its anchor in steps of ``slack``."""
        context = suffix.before[::-1] + suffix.after
        anchor_offset = len(suffix.before)
        min_shift = self.length - len(suffix.after)
        for shift in range(
            min_shift - min_shift % self.slack, anchor_offset + 1, self.slack
        ):
            after = context[
                anchor_offset
                - shift : anchor_offset
                - max(shift, min_shift)
                + self.length
            ]
            before = suffix.before[shift : shift + self.slack - 1]
            anchor = suffix.anchor - shift
            yield Suffix(after, before, suffix.doc, suffix.variant, anchor, anchor)


@dataclass(slots=True)
class MatchExtent:
    """The number of bytes before and after a suffix's anchor that duplicates cover. ``after == 0`` means no match."""

    suffix: Suffix
    before: int = 0
    after: int = 0


_get_bytes_before = attrgetter("suffix.before")


def _merge_suffix_groups(
    group_a: list[MatchExtent],
    group_b: list[MatchExtent],
    forward_lcp: int,
    min_length: int,
) -> list[MatchExtent]:
    """Merge two groups of suffixes that share a prefix of ``forward_lcp`` bytes, updating their match extents.

    Both groups must be sorted by ``suffix.before``. A suffix's longest backward match is with a neighbour in that
    order, so only neighbours are compared.
    """
    smaller, larger = (
        (group_a, group_b) if len(group_a) < len(group_b) else (group_b, group_a)
    )
    for extent in smaller:
        insert_idx = bisect(larger, extent.suffix.before, key=_get_bytes_before)
        for neighbour in larger[max(insert_idx - 1, 0) : insert_idx + 1]:
            backward_lcp = common_prefix(extent.suffix.before, neighbour.suffix.before)
            if backward_lcp + forward_lcp >= min_length:
                for matched in (extent, neighbour):
                    matched.before, matched.after = max(
                        matched.before, backward_lcp
                    ), max(matched.after, forward_lcp)
        larger.insert(insert_idx, extent)
    return larger


def find_repeats(
    sorted_suffixes: Iterable[tuple[int, Suffix]], anchoring: Anchoring
) -> Iterator[MatchExtent]:
    """Yield the match extent of each suffix that contains a duplicate substring.

    Takes sorted suffixes, each paired with the length of its longest common prefix (LCP) with the previous one.
    Traverses the LCP intervals bottom-up, buffering the suffixes of only one prefix at a time.
    """
    lcp_stack: list[int] = []
    group_stack: list[list[MatchExtent]] = []
    for lcp, suffix in chain(sorted_suffixes, [(0, None)]):
        while len(group_stack) > 1 and lcp_stack[-1] >= lcp:
            group_stack.append(
                _merge_suffix_groups(
                    group_stack.pop(),
                    group_stack.pop(),
                    lcp_stack.pop(),
                    anchoring.length,
                )
            )
        if group_stack and lcp < anchoring.prefix:
            lcp_stack.pop()
            yield from (extent for extent in group_stack.pop() if extent.after)
        if suffix:
            is_periodic = suffix.last > suffix.anchor
            lcp_stack.append(lcp)
            group_stack.append(
                [
                    (
                        MatchExtent(suffix, len(suffix.before), len(suffix.after))
                        if is_periodic
                        else MatchExtent(suffix)
                    )
                ]
            )
