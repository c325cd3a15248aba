"""Closed-form deficit round-robin scheduling of token queues, which any task can evaluate at any window.

Each window is one round, in which the queues are served in a fixed order. A queue's deficit grows by its share of the
remaining capacity, weighted against the queues after it. It emits as many whole tokens as the deficit covers and
carries the fraction over to the next window. The last queue takes all remaining capacity, so every window is full.

After any number of windows, a queue's cumulative credit is its share of the total capacity offered to it, so a single
division gives both its deficit and its emitted token count. This is how deficits carry across partitions: each task
computes the counters that a sequential scheduler would have at its windows, without waiting for other tasks.

A queue's allocation depends on all preceding queues, which does not scale to very many queues. A queue can therefore
split its capacity between two children by the same rule, forming a binary tree with one source per leaf. Each source
has its own deficit, computed from the few nodes on its path from the root.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np


def _mul_div(
    value: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Compute ``value * numerator // denominator`` exactly, even if the product overflows 64 bits.

    A denominator of 0 is treated as 1.
    """
    denominator = np.maximum(denominator, 1)
    estimate = (value * (numerator / denominator)).astype(np.int64)
    return estimate + (value * numerator - estimate * denominator) // denominator


def compute_phases(sizes: Sequence[int], weights: Sequence[float]) -> list[list[int]]:
    """Return the number of tokens each queue emits in each phase.

    A phase ends when a queue is exhausted. Zero-weight queues share the final phase.
    """
    remaining, phases = list(sizes), []
    while any(remaining):
        active_weights = [
            Fraction(weight) if size else 0 for size, weight in zip(remaining, weights)
        ]
        rounds = min(
            (
                size / weight
                for size, weight in zip(remaining, active_weights)
                if weight
            ),
            default=None,
        )
        phases.append(
            remaining
            if rounds is None
            else [int(rounds * weight) for weight in active_weights]
        )
        remaining = [size - sent for size, sent in zip(remaining, phases[-1])]
    return phases


class WeightedRoundRobin:
    """Schedule for queues with the given sizes and target weights. A *position* is a token offset across all queues."""

    def __init__(self, sizes: Sequence[int], weights: Sequence[float]):
        # All tables are indexed by queue, then by phase.
        self._own = np.array(
            compute_phases(sizes, weights) or [sizes], np.int64
        ).T.copy()
        self._onwards = np.cumsum(self._own[::-1], axis=0)[::-1].copy()
        self._sent_before = np.cumsum(self._own, axis=1) - self._own
        self._phase_starts = self._sent_before.sum(axis=0)

    def sent(self, queue: int, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return cumulative token counts for ``queue`` and for all earlier queues when rounds end at ``positions``."""
        positions = np.minimum(positions, self._own.sum())
        phase = np.searchsorted(self._phase_starts, positions, side="right") - 1
        total_capacity = capacity = positions - self._phase_starts[phase]
        for prev_queue in range(queue):
            capacity = capacity - _mul_div(
                capacity, self._own[prev_queue][phase], self._onwards[prev_queue][phase]
            )
        sent_in_phase = _mul_div(
            capacity, self._own[queue][phase], self._onwards[queue][phase]
        )
        return (
            self._sent_before[queue][phase] + sent_in_phase,
            self._sent_before[:queue].sum(axis=0)[phase] + total_capacity - capacity,
        )

    def position(self, queue: int, token_indices: np.ndarray) -> np.ndarray:
        """Return the last position at which each token (indexed from 0 within the queue) has not yet been emitted."""
        phase = (
            np.searchsorted(self._sent_before[queue], token_indices, side="right") - 1
        )
        tokens_needed = token_indices + 1 - self._sent_before[queue][phase]
        capacity = (
            -_mul_div(
                -tokens_needed, self._onwards[queue][phase], self._own[queue][phase]
            )
            - 1
        )
        for prev_queue in reversed(range(queue)):
            capacity = _mul_div(
                capacity,
                self._onwards[prev_queue][phase],
                self._onwards[prev_queue + 1][phase],
            )
        return self._phase_starts[phase] + capacity


@dataclass(frozen=True)
class SourceTreeSchedule:
    """Binary tree schedule for the sources within one queue. A single-source queue has no internal nodes.

    The arrays are indexed by depth (root first), then by root-to-leaf path. ``first`` is the token count of a node's
    first subtree, ``whole`` is the node's total, and ``in_second`` is whether the path enters the second subtree.
    """

    schedule: WeightedRoundRobin
    queue: int
    first: np.ndarray
    whole: np.ndarray
    in_second: np.ndarray

    def sent(
        self, paths: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``WeightedRoundRobin.sent``, for the leaf source of each path."""
        capacity, preceding = self.schedule.sent(self.queue, positions)
        for first_size, node_size, in_second in zip(
            self.first, self.whole, self.in_second
        ):
            first_sent = _mul_div(capacity, first_size[paths], node_size[paths])
            is_second = in_second[paths]
            capacity = np.where(is_second, capacity - first_sent, first_sent)
            preceding = preceding + first_sent * is_second
        return capacity, preceding

    def position(self, paths: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Like ``WeightedRoundRobin.position``, for the leaf source of each path."""
        for depth in reversed(range(len(self.first))):
            first_size, node_size, is_second = (
                table[depth][paths]
                for table in (self.first, self.whole, self.in_second)
            )
            capacity = _mul_div(
                np.where(is_second, token_indices, -token_indices - 1),
                node_size,
                np.where(is_second, node_size - first_size, first_size),
            )
            token_indices = np.where(is_second, capacity, -capacity - 1)
        return self.schedule.position(self.queue, token_indices)
