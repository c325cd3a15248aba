"""Task-local part of a metric-space similarity join on Jaccard distance.

A *region* is a set of documents, each assigned a side. Side 0 is self-joined, and side 1 is joined with side -1. Each
step compares all documents with a few *pivots*, which are then removed. The remaining documents are partitioned into
the Voronoi cells of their nearest pivots. Let x lie in the cell of p, and y in that of q, at most r apart. By the
triangle inequality d(x, q) <= d(y, q) + r <= d(y, p) + r <= d(x, p) + 2r. So only documents within this *window* of
another cell are replicated, to a region for that pair of cells, and every similar pair ends up in exactly one subregion
(Jacox and Samet, "Metric space similarity joins", 2008).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from linkatlas.llm.arrays import lengths_to_offsets, get_element_indices, splitmix64
from linkatlas.llm.neighbourhoods import hash_shingles
from linkatlas.llm.words import dictionary_encode_sets

NUM_PIVOTS = 8
# With this few unresolved pairs, partitioning a region costs more than using each of its documents as a pivot in turn.
SMALL_REGION_PAIRS = 4096
# Widen windows by this much so that floating-point rounding can't exclude a document.
_TOLERANCE = 1e-9


def iter_subregions(
    distances: np.ndarray,
    sides: np.ndarray,
    random_keys: np.ndarray,
    radius: float,
    parts: int = 1,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Partition documents by their distances to the pivots, yielding each subregion's id, members and sides.

    ``random_keys`` break ties between equidistant pivots and split every cell into ``parts`` partitions.
    """
    num_pivots = distances.shape[1]
    excess_distances = distances - distances.min(axis=1, keepdims=True)
    tie_breakers = splitmix64(
        random_keys[:, None] + np.arange(num_pivots, dtype=np.uint64)
    ) | np.uint64(1)
    assignments = (tie_breakers * (excess_distances == 0)).argmax(axis=1) * parts + (
        random_keys % np.uint64(parts)
    ).astype(np.int64)
    members, cells = np.nonzero(
        np.repeat(excess_distances <= 2 * radius + _TOLERANCE, parts, axis=1)
    )

    primary_cells = assignments[members]
    new_sides = np.where(
        sides[members] == 0, np.sign(cells - primary_cells), sides[members]
    )
    region_ids = np.where(
        new_sides < 0,
        cells * num_pivots * parts + primary_cells,
        primary_cells * num_pivots * parts + cells,
    )
    for region_id in np.flatnonzero(np.bincount(region_ids)):
        yield int(region_id), members[region_ids == region_id], new_sides[
            region_ids == region_id
        ]


class LinkCounter:
    """Accumulates link ``counts`` for a task's rows in one region. Each link is counted once across all regions.

    Each row represents ``copies`` documents. Two rows may share several initial ``regions``, in which case their link
    is counted in the one with the lowest id; the current region descends from ``origin``. A row flagged ``is_pivot``
    also appears as a regular row in one slice.
    """

    def __init__(self, rows: pa.Table):
        self._keys, self._copies, self._guests = (
            rows[name].to_numpy() for name in ("key", "copies", "is_pivot")
        )
        regions = rows["regions"].combine_chunks()
        self._origin = rows["origin"][0].as_py()
        self._regions = regions.flatten().to_numpy()
        self._bounds = lengths_to_offsets(regions.value_lengths().to_numpy())
        self.counts = np.zeros(len(rows), np.int64)

    def _meeting_first(self, neighbours: np.ndarray, pivot: int) -> np.ndarray:
        pivot_regions = self._regions[self._bounds[pivot] : self._bounds[pivot + 1]]
        rows, positions = get_element_indices(
            self._bounds[neighbours + 1] - self._bounds[neighbours]
        )
        in_earlier_region = np.isin(
            self._regions[self._bounds[neighbours][rows] + positions],
            pivot_regions[pivot_regions < self._origin],
        )
        return np.delete(neighbours, rows[in_earlier_region])

    def add(self, pivot: int, neighbours: np.ndarray, pivots: np.ndarray) -> None:
        """Count a pivot's links at both endpoints. For two linked ``pivots``, only the one with the lower key counts."""
        keys = self._keys[neighbours]
        counted_elsewhere = self._guests[neighbours] | (
            np.isin(keys, self._keys[pivots]) & (keys <= self._keys[pivot])
        )
        neighbours = self._meeting_first(neighbours[~counted_elsewhere], pivot)
        self.counts[neighbours] += self._copies[pivot]
        self.counts[pivot] += self._copies[neighbours].sum()


class ShingledDocuments:
    """The shingle sets of a task's documents, with the connected components (``classes``) and ``links`` found so far.

    With a ``link_counter``, pairs in the same component are still compared, so that all links are counted.
    """

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        size: int,
        threshold: Fraction,
        link_counter: LinkCounter | None = None,
    ):
        unique_hashes, self._shingles, self._bounds = dictionary_encode_sets(
            *hash_shingles(texts, size), len(texts)
        )
        self._marks, self._sizes = np.zeros(len(unique_hashes), np.int32), np.diff(
            self._bounds
        )
        self._threshold = threshold
        self.radius = float(1 - threshold)
        self._tally = link_counter
        self.classes = np.unique(labels, return_inverse=True)[1]
        self.links: list[tuple[int, int, float]] = []

    def compare(
        self, members: np.ndarray, sides: np.ndarray, pivot_indices: np.ndarray | slice
    ) -> np.ndarray:
        """Return each member's exact Jaccard distance to each pivot, recording one link per newly merged component."""
        sizes = self._sizes[members]
        pivots = members[pivot_indices]
        rows, positions = get_element_indices(sizes)
        member_shingles = self._shingles[self._bounds[members][rows] + positions]
        starts = lengths_to_offsets(sizes)[:-1]
        distances = np.empty((len(members), len(pivots)))
        for column, (pivot, side) in enumerate(
            zip(pivots.tolist(), sides[pivot_indices])
        ):
            pivot_shingles = self._shingles[
                self._bounds[pivot] : self._bounds[pivot + 1]
            ]
            self._marks[pivot_shingles] = 1
            intersection = np.add.reduceat(
                self._marks.take(member_shingles), starts, dtype=np.int32
            ).astype(np.int64)
            self._marks[pivot_shingles] = 0
            union = sizes + len(pivot_shingles) - intersection
            distances[:, column] = 1 - intersection / union

            is_linked = (
                intersection * self._threshold.denominator
                >= union * self._threshold.numerator
            )
            if self._tally:
                self._tally.add(pivot, members[is_linked & (sides == -side)], pivots)
            new_matches = np.flatnonzero(
                is_linked & (self.classes[members] != self.classes[pivot])
            )
            if len(new_matches):
                components, first_indices = np.unique(
                    self.classes[members[new_matches]], return_index=True
                )
                self.links += [
                    (members[row], pivot, intersection[row] / union[row])
                    for row in new_matches[first_indices]
                ]
                component_map = np.arange(len(self.classes))
                component_map[components] = self.classes[pivot]
                self.classes = component_map[self.classes]
        return distances

    def _open_pairs(self, members: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Count each member's unresolved pairs: the join candidates not yet known to be connected to it."""
        bins = (
            3
            * np.unique(
                members if self._tally else self.classes[members], return_inverse=True
            )[1]
            + 1
        )
        component_counts = np.bincount(bins + sides, minlength=3 * len(members))
        return (
            np.bincount(1 + sides, minlength=3)[1 - sides]
            - component_counts[bins - sides]
        )

    def join(self, sides: np.ndarray, random_keys: np.ndarray) -> None:
        """Run the similarity join, repeatedly partitioning the documents until no unresolved pairs remain."""
        regions = [(np.arange(len(sides)), sides, random_keys)]
        while regions:
            members, sides, random_keys = regions.pop()
            unresolved_counts = self._open_pairs(members, sides)
            order = np.lexsort((random_keys, -unresolved_counts))[
                : np.count_nonzero(unresolved_counts)
            ]
            if not len(order):
                continue
            distances = self.compare(members[order], sides[order], slice(NUM_PIVOTS))[
                NUM_PIVOTS:
            ]
            remaining = order[NUM_PIVOTS:]
            members, sides, random_keys = (
                members[remaining],
                sides[remaining],
                splitmix64(random_keys[remaining]),
            )
            if unresolved_counts[remaining].sum() > 2 * SMALL_REGION_PAIRS:
                subregions = iter_subregions(distances, sides, random_keys, self.radius)
                regions += [
                    (members[indices], new_sides, random_keys[indices])
                    for _, indices, new_sides in subregions
                ]
            elif len(remaining) > 1:
                regions.append((members, sides, random_keys))
