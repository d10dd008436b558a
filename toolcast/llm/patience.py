"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words, strictly increasing in both `text` and `template`.

    Words that occur exactly once on each side are anchors. The longest increasing subsequence of anchors
    is kept, and the gaps between them are aligned in the same way, using the words unique to each gap.
    A gap with no anchors falls back to its longest common subsequence.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        counts, positions = Counter(
            text[text_span.start : text_span.stop]
        ), defaultdict(list)
        for j in reversed(template_span):
            positions[template[j]].append(j)
        anchors = [
            (i, positions[text[i]][0])
            for i in text_span
            if counts[text[i]] == 1 == len(positions[text[i]])
        ]
        matches = longest_increasing_subsequence(
            anchors or [(i, j) for i in text_span for j in positions[text[i]]]
        )
        pairs += matches
        if anchors:
            for before, after in pairwise(
                [
                    (text_span.start - 1, template_span.start - 1),
                    *matches,
                    (text_span.stop, template_span.stop),
                ]
            ):
                gap = range(before[0] + 1, after[0]), range(before[1] + 1, after[1])
                if all(gap):
                    gaps.append(gap)
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of `pairs` with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
