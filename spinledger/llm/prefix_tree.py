"""A compressed trie of sorted sets for batched set similarity search."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import inf

import numpy as np

from spinledger.llm.batches import lengths_to_offsets, offsets_to_segment_ids


class _Node:
    """A run of elements shared by all sets in a subtree, with suffix length and set size bounds for pruning."""

    def __init__(self, label: np.ndarray):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.ending: list[tuple[int, int]] = []
        self.longest_rest = 0
        self.least_size = inf

    def split(self, index: int) -> None:
        child = _Node(self.label[index:])
        child.children, child.ending = self.children, self.ending
        child.longest_rest, child.least_size = self.longest_rest, self.least_size
        self.label, self.children, self.ending = (
            self.label[:index],
            {child.label[0]: child},
            [],
        )
        self.longest_rest += len(child.label)


class PrefixTree:
    """An index of sets, each represented as an ascending array of integers below ``universe_size``.

    A set's ``size`` may exceed its array length, because it also counts elements omitted for being unique to that set.
    """

    def __init__(self, universe_size: int):
        self._universe = universe_size
        self._branches: dict[int, _Node] = {}

    def add(self, set_id: int, elements: np.ndarray, size: int) -> None:
        """Insert a non-empty set."""
        branches = self._branches
        while len(elements):
            node = branches.setdefault(elements[0], _Node(elements))
            length = min(len(node.label), len(elements))
            mismatches = np.flatnonzero(node.label[:length] != elements[:length])
            prefix_length = mismatches[0] if len(mismatches) else length
            if prefix_length < len(node.label):
                node.split(prefix_length)
            elements = elements[prefix_length:]
            branches = node.children
            node.longest_rest, node.least_size = max(
                node.longest_rest, len(elements)
            ), min(node.least_size, size)
        node.ending.append((set_id, size))

    def similar(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        first_match_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set IDs, each with the indices of the probes whose Jaccard similarity reaches ``threshold``.

        A pair only counts if its smallest shared element is flagged in ``first_match_mask``. All probes traverse the
        tree together. The overlap with a node's path is computed once for all sets in its subtree. A probe is pruned
        when neither the subtree's longest suffix nor its own remaining elements leave room for the required overlap,
        taking the shorter of the two as the upper bound.
        """
        offsets = lengths_to_offsets([len(probe) for probe in probes])
        elements = np.concatenate(probes)
        probe_ids = offsets_to_segment_ids(offsets)
        membership = np.zeros((self._universe, len(probes)), bool)
        membership[elements, probe_ids] = True
        sorted_keys = probe_ids * self._universe + elements

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * (threshold.numerator + threshold.denominator)
                >= size_sum * threshold.numerator
            )

        stack = [
            (node, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for node in self._branches.values()
        ]
        while stack:
            node, active_ids, parent_overlap = stack.pop()
            matches = membership[node.label].take(active_ids, axis=1)
            overlap = parent_overlap + matches.sum(axis=0, dtype=np.int32)
            probe_remaining = offsets[active_ids + 1] - sorted_keys.searchsorted(
                active_ids * self._universe + node.label[-1], "right"
            )
            is_candidate = meets_threshold(
                overlap + np.minimum(probe_remaining, node.longest_rest),
                sizes[active_ids] + node.least_size,
            )
            is_first_match = is_candidate & (parent_overlap == 0) & (overlap > 0)
            is_candidate[is_first_match] = first_match_mask[
                node.label[matches[:, is_first_match].argmax(axis=0)]
            ]
            if is_candidate.any():
                active_ids, overlap = active_ids[is_candidate], overlap[is_candidate]
                for set_id, size in node.ending:
                    yield set_id, active_ids[
                        meets_threshold(overlap, sizes[active_ids] + size)
                    ]
                stack += [
                    (child, active_ids, overlap) for child in node.children.values()
                ]
