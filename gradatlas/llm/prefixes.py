"""Prefix-filter signatures for set similarity joins: similar sets share at least one signature.

Implements the partitioned k-wise prefix scheme of Wang et al., "Local similarity search for
unstructured text", 2016. Tokens are sorted by ascending frequency and partitioned into groups, each
with a combination size k. If two sets share fewer than k prefix tokens in every group, a prefix
with n tokens in a group has at least n - k + 1 that are missing from the other set. The prefix is
extended until these guaranteed mismatches exceed what the threshold allows. Similar sets therefore
share k tokens in some group, and those combinations are the signatures: single rare tokens, and
pairs or triples of frequent ones.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

_SIGNATURE_MASK = (1 << 63) - 1
_PREFIX_TOKENS_PER_GROUP = 2


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix-filter signature scheme for a Jaccard similarity threshold.

    ``class_limits`` are the frequencies above which tokens are indexed in pairs, triples, etc.
    """

    threshold: Fraction
    class_limits: Sequence[int]

    def least_overlap(self, size):
        """Return the minimum overlap with any similar set, which is also that set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def is_similar(self, overlap, size, other_size):
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def signatures(
        self, size: int, shared_tokens: np.ndarray, frequencies: np.ndarray
    ) -> dict[int, int]:
        """Map each signature to the largest candidate set size for which it can be the first match.

        ``shared_tokens`` are the set's tokens that also occur in other sets. All remaining tokens
        are guaranteed mismatches.
        """
        order = np.lexsort((shared_tokens, frequencies))
        tokens = shared_tokens[order].tolist()
        combination_sizes = (
            np.searchsorted(self.class_limits, frequencies[order]) + 1
        ).tolist()
        max_candidate_sizes = {}
        for num_groups in self._group_counts(size):
            for signature, max_candidate_size in self._prefix(
                size, tokens, combination_sizes, num_groups
            ):
                if max_candidate_size > max_candidate_sizes.get(signature, 0):
                    max_candidate_sizes[signature] = max_candidate_size
        return max_candidate_sizes

    def _prefix(
        self,
        size: int,
        tokens: list[int],
        combination_sizes: list[int],
        num_groups: int,
    ) -> Iterator[tuple[int, int]]:
        numerator, denominator = self.threshold.as_integer_ratio()
        max_overlap = len(tokens)
        min_overlap = self.least_overlap(size)
        tokens_by_group = defaultdict(list)
        for token, k in zip(tokens, combination_sizes):
            if max_overlap < min_overlap:
                return
            max_candidate_size = (
                max_overlap * (numerator + denominator) // numerator - size
            )
            if k == 1 or not num_groups:
                yield token & _SIGNATURE_MASK, max_candidate_size
                max_overlap -= 1
                continue
            group_tokens = tokens_by_group[k, (token >> 16) % num_groups]
            for other_tokens in combinations(group_tokens, k - 1):
                yield (token + sum(other_tokens)) & _SIGNATURE_MASK, max_candidate_size
            group_tokens.append(token)
            max_overlap -= len(group_tokens) >= k

    def _group_counts(self, size: int) -> list[int]:
        """Return all group counts that may apply, since a pair uses its smaller set's grouping."""
        min_level = self._level(self.least_overlap(size))
        max_level = self._level(size)
        return [(1 << level) >> 1 for level in range(min_level, max_level + 1)]

    def _level(self, size: int) -> int:
        """Return the grouping level for a set of the given size.

        Frequency classes are hashed into ``2 ** (level - 1)`` groups; level 0 indexes single tokens
        only. The group count grows with the prefix, which keeps the number of combinations linear
        in the set size. It is capped so the set has enough tokens to extend its prefix in every
        group.
        """
        extra_tokens_per_group = sum(range(len(self.class_limits) + 1))
        suffix_length = self.least_overlap(size) - 1
        target_groups = (size - suffix_length) // _PREFIX_TOKENS_PER_GROUP
        return (
            min(target_groups, suffix_length // extra_tokens_per_group).bit_length()
            if extra_tokens_per_group
            else 0
        )
