"""Prefix-filter signatures: two sets above a Jaccard threshold always share at least one.

Tokens are ordered from rare to frequent, so similar sets share a token in their prefixes. A
frequent token would generate too many candidate pairs, so tokens are split into frequency classes,
and a signature of class k combines k tokens of that class. The prefix is extended until removing
the tokens that a matching set may lack cannot eliminate all its combinations (Wang et al., "Local
similarity search for unstructured text", 2016).

Tokens are combined only within small groups, which keeps the signature count linear in set size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from coldledger.llm.arrays import mix64, concat_ranges, find_run_offsets

# Tokens in at least 2 ** 6 documents are indexed in pairs; those in at least 2 ** 12, in triples.
CLASS_MAGNITUDES = (6, 12)


class PrefixScheme:
    """Signature generator for one threshold. All sets in a join must use the same scheme."""

    def __init__(
        self, threshold: float, class_magnitudes: tuple[int, ...] = CLASS_MAGNITUDES
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.shared, self.whole = (
            Fraction(threshold).limit_denominator().as_integer_ratio()
        )
        self._class_magnitudes = class_magnitudes

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum number of tokens that a set of this size shares with any match."""
        return -(-size * self.shared // self.whole)

    def signatures(
        self, tokens: np.ndarray, magnitudes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a sorted token set and the maximum match size for each.

        A larger set needs a larger overlap to match, so it is found within a shorter prefix. The
        maximum match size is the size of the largest matching set that needs the signature.
        """
        size = len(tokens)
        order = np.argsort(magnitudes, kind="stable")
        tokens, magnitudes = tokens[order], magnitudes[order]
        # A pair's token grouping depends on its smaller set's size, rounded down to a power of two.
        scales = range(self.least_overlap(size).bit_length() - 1, size.bit_length())
        parts = [
            part
            for scale in scales
            for part in self._combine(tokens, magnitudes, 2**scale)
        ]
        signatures, depths = map(np.concatenate, zip(*parts))

        by_depth = np.argsort(depths, kind="stable")
        signatures, first_idx = np.unique(signatures[by_depth], return_index=True)
        overlap = size - depths[by_depth][first_idx] + 1
        return (
            signatures.view(np.int64),
            overlap * (self.shared + self.whole) // self.shared - size,
        )

    def _combine(
        self, tokens: np.ndarray, magnitudes: np.ndarray, scale: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the signatures of each frequency class with their depths.

        The depth of a prefix is the minimum number of tokens whose removal eliminates all its
        signatures. The first k - 1 tokens of a group add no depth, so the number of groups is
        capped to ensure that the full set always reaches the required depth.
        """
        max_width = len(self._class_magnitudes) + 1
        num_groups = (self.least_overlap(scale) - 1) // max(sum(range(max_width)), 1)
        width = 1 + np.searchsorted(self._class_magnitudes, magnitudes) * (
            num_groups > 0
        )
        group = width * num_groups + (
            (tokens >> 32) * np.uint64(num_groups) >> 32
        ).view(np.int64)

        by_group = np.argsort(group, kind="stable")
        tokens = tokens[by_group]
        magnitudes = magnitudes[by_group]
        width = width[by_group]
        rank_in_group = concat_ranges(0, np.diff(find_run_offsets(group[by_group])))
        adds_depth = np.empty(len(tokens), bool)
        adds_depth[by_group] = rank_in_group >= width - 1
        depth = np.cumsum(adds_depth)[by_group]

        # A token unique to this set counts towards the depth, but cannot match another set.
        in_prefix = depth <= len(tokens) - self.least_overlap(len(tokens)) + 1
        last_idx = token_idx = np.flatnonzero(in_prefix & (magnitudes > 1))
        signatures = tokens[last_idx]
        for num_tokens in range(1, max_width + 1):
            is_complete = width[last_idx] == num_tokens
            yield signatures[is_complete], depth[last_idx[is_complete]]
            if is_complete.all():
                return
            fanout = np.where(is_complete, 0, rank_in_group[token_idx])
            last_idx = np.repeat(last_idx, fanout)
            token_idx = concat_ranges(token_idx - fanout, fanout)
            signatures = np.repeat(mix64(signatures), fanout) + tokens[token_idx]
