"""A trie of ordered, weighted token sets for Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from shelfcast.llm.arrays import find_runs

# Probes are searched in batches whose token-by-probe matrices have at most this many cells.
MAX_TABLE_CELLS = 2**23
_FIRST_EDGE_TOKENS = 8


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check ``overlap / (total_size - overlap) >= threshold`` for arrays or Spark columns."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= total_size * numerator


@dataclass
class _Node:
    edge: np.ndarray
    # Pruning bounds for this subtree: the minimum set size and the maximum weight after the edge.
    least_size: int
    most_remaining: int
    ends: Sequence[int]
    children: list = field(default_factory=list)


class SetTrie:
    """A trie over the ``sets`` indexed by ``members``; sets with a common prefix share a path.

    Each set is an ascending array of token ids. Its size may exceed its total token weight,
    because the size also counts elements unique to that set.
    """

    def __init__(
        self,
        sets: list[np.ndarray],
        sizes: np.ndarray,
        weights: np.ndarray,
        members: np.ndarray,
    ):
        self.sets = sets
        self.sizes = sizes
        self.weights = weights
        self.roots: list[_Node] = []
        nonempty = (member for member in members if len(sets[member]))
        order = np.array(
            sorted(nonempty, key=lambda m: sets[m].astype(">u4").tobytes()), np.int64
        )
        totals = np.array([weights[tokens].sum() for tokens in sets])
        stack = [(self.roots, order, 0, 0)]
        while stack:
            siblings, subtree, depth, prefix_weight = stack.pop()
            for start, count in zip(
                *find_runs(np.array([sets[member][depth] for member in subtree]))
            ):
                branch = subtree[start : start + count]
                edge = _common_edge(sets[branch[0]], sets[branch[-1]], depth)
                next_depth, weight = (
                    depth + len(edge),
                    prefix_weight + weights[edge].sum(),
                )
                terminals = [
                    member for member in branch if len(sets[member]) == next_depth
                ]
                node = _Node(
                    edge, sizes[branch].min(), totals[branch].max() - weight, terminals
                )
                siblings.append(node)
                if len(terminals) < count:
                    stack.append(
                        (node.children, branch[len(terminals) :], next_depth, weight)
                    )

    def search(
        self, probes: np.ndarray, threshold: Fraction, token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets, each with the probes whose similarity is at least ``threshold``.

        A pair is included only if ``token_mask`` is true for its first common token.
        """
        batch_size = max(1, MAX_TABLE_CELLS // max(len(self.weights), 1))
        for start in range(0, len(probes), batch_size):
            yield from self._walk(
                probes[start : start + batch_size], threshold, token_mask
            )

    def _walk(
        self, probes: np.ndarray, threshold: Fraction, token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse depth-first, computing each edge's overlap once for its whole subtree."""
        probe_weights = np.zeros((len(self.weights), len(probes)), np.int32)
        for column, probe in enumerate(probes):
            probe_weights[self.sets[probe], column] = self.weights[self.sets[probe]]
        remaining = np.cumsum(probe_weights, axis=0, dtype=np.int32)
        np.subtract(probe_weights.sum(axis=0, dtype=np.int32), remaining, out=remaining)
        sizes = self.sizes[probes]

        all_probes = np.arange(len(probes))
        zero_overlap = np.zeros(len(probes), np.int64)
        stack = [(root, all_probes, zero_overlap) for root in self.roots]
        while stack:
            node, active, prev_overlap = stack.pop()
            matched = probe_weights[node.edge[:, None], active]
            overlap = prev_overlap + matched.sum(axis=0)
            max_overlap = overlap + np.minimum(
                remaining[node.edge[-1], active], node.most_remaining
            )
            viable = meets_jaccard_threshold(
                max_overlap, sizes[active] + node.least_size, threshold
            )
            first_hits = np.flatnonzero(viable & (prev_overlap == 0) & (overlap > 0))
            viable[first_hits] = token_mask[
                node.edge[(matched[:, first_hits] > 0).argmax(axis=0)]
            ]
            active, overlap = active[viable], overlap[viable]
            if not len(active):
                continue
            for member in node.ends:
                is_similar = meets_jaccard_threshold(
                    overlap, sizes[active] + self.sizes[member], threshold
                )
                yield member, probes[active[is_similar]]
            stack.extend((child, active, overlap) for child in node.children)


def _common_edge(first_set: np.ndarray, last_set: np.ndarray, depth: int) -> np.ndarray:
    """Return the common prefix, starting at ``depth``, of all sets that sort between these two.

    Long paths are split into edges of increasing length, so dissimilar probes are pruned early.
    """
    end = min(len(first_set), len(last_set), max(_FIRST_EDGE_TOKENS, 3 * depth))
    mismatches = np.flatnonzero(first_set[depth:end] != last_set[depth:end])
    return first_set[depth : depth + mismatches[0] if len(mismatches) else end]
