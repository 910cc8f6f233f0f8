"""Decompose the fragment flow over one locus's splice graph into isoforms.

An *edge* is a junction, or a zero-length edge at a splice site with read-through coverage. A *phase* is the list of
edges observed in one fragment. Paths are extracted greedily, heaviest first, until every credible phase is covered.
At a branch, a path avoids edges that conflict with mate-pair evidence, and otherwise follows the residual flow.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, permutations

Interval = tuple[int, int]
Phases = Mapping[tuple[Interval, ...], int]

_FORWARD, _BACKWARD = 1, -1


def decompose_splice_graph(
    islands: Sequence[Interval],
    junctions: Mapping[Interval, str],
    phases: Phases,
    min_percent: int,
) -> Iterator[tuple[str, list[Interval]]]:
    """Yield the strand and exons of each isoform, given a locus's sorted islands and its junction-to-strand mapping.

    A junction of unknown strand may be used on either. Support below `min_percent` of a competing edge's is treated as noise.
    """
    paths_by_edge = defaultdict(list)
    for strand in sorted(set(junctions.values()) - {"."}) or ["."]:
        strand_junctions = {
            junction
            for junction, junction_strand in junctions.items()
            if junction_strand in (strand, ".")
        }
        graph = _SpliceGraph(islands, strand_junctions, phases, min_percent)
        for phase in graph.constraints():
            if not any(path.issuperset(phase) for path in paths_by_edge[phase[0]]) and (
                path := graph.take_path(phase)
            ):
                for edge in (edges := set(path)):
                    paths_by_edge[edge].append(edges)
                yield strand, graph.exons(path)


class _SpliceGraph:
    def __init__(
        self,
        islands: Sequence[Interval],
        junctions: set[Interval],
        phases: Phases,
        min_percent: int,
    ):
        self._islands = islands
        self._min_percent = min_percent
        compatible_phases = {
            phase: n
            for phase, n in phases.items()
            if all(a == b or (a, b) in junctions for a, b in phase)
        }
        flow, spliced_flow = Counter(), Counter()
        for phase, n_fragments in compatible_phases.items():
            flow.update(dict.fromkeys(phase, n_fragments))
        for junction in junctions:
            spliced_flow.update(dict.fromkeys(junction, flow[junction]))
        read_through_edges = {
            (site, site)
            for site, n in spliced_flow.items()
            if flow[site, site] and 100 * flow[site, site] >= min_percent * n
        }
        self._flow = {
            edge: flow[edge] for edge in sorted(junctions | read_through_edges)
        }
        self._left_over = dict(self._flow)

        self._sites = sorted(spliced_flow)
        self._leaving = defaultdict(list)
        for edge in self._flow:
            self._leaving[edge[0], _FORWARD].append(edge)
            self._leaving[edge[1], _BACKWARD].append(edge)
        self._phases = Counter()
        self._together = defaultdict(Counter)
        for phase, n_fragments in compatible_phases.items():
            known_edges = tuple(edge for edge in phase if edge in self._flow)
            self._phases[known_edges] += n_fragments
            for edge_a, edge_b in permutations(known_edges, 2):
                self._together[edge_a][edge_b] += n_fragments

    def constraints(self) -> list[tuple[Interval, ...]]:
        """Return the phases that paths must cover: credible multi-edge phases, then single edges, each heaviest first."""
        multi_edge = [phase for phase in self._phases if len(phase) > 1]
        credible = [
            phase
            for phase in multi_edge
            if not any(self._exclude(*pair) for pair in combinations(phase, 2))
        ]
        single_edge = [
            (edge,) for edge in sorted(self._flow, key=self._flow.get, reverse=True)
        ]
        return (
            sorted(
                credible, key=lambda phase: (-self._phases[phase] * len(phase), phase)
            )
            + single_edge
        )

    def take_path(self, phase: tuple[Interval, ...]) -> list[Interval] | None:
        """Return a full path through all edges of `phase`, or None. Its bottleneck is subtracted from the residual flow."""
        path = [phase[0]]
        for target in phase[1:]:
            while path[-1] != target:
                if not (
                    candidates := [
                        edge
                        for edge in self._onward(path[-1], _FORWARD)
                        if self._leads_to(edge, target)
                    ]
                ):
                    return None
                path.append(self._choose(candidates, [*path, *phase]))
        while candidates := self._onward(path[-1], _FORWARD):
            path.append(self._choose(candidates, path))
        while candidates := self._onward(path[0], _BACKWARD):
            path.insert(0, self._choose(candidates, path))
        bottleneck = min(map(self._left_over.get, path))
        for edge in path:
            self._left_over[edge] -= bottleneck
        return path

    def exons(self, path: list[Interval]) -> list[Interval]:
        """Return the path's exons, from the start of its first island to the end of its last."""
        boundaries = [site for edge in path if edge[0] < edge[1] for site in edge]
        boundaries = [
            self._island(path[0][0] - 1)[0],
            *boundaries,
            self._island(path[-1][1])[1],
        ]
        return list(zip(boundaries[::2], boundaries[1::2]))

    def _island(self, position: int) -> Interval:
        return self._islands[
            bisect_right(self._islands, position, key=lambda island: island[0]) - 1
        ]

    def _onward(self, edge: Interval, direction: int) -> list[Interval]:
        """Return the outgoing edges at the island's next splice site that has any in `direction`."""
        position = edge[direction == _FORWARD]
        start, end = self._island(position - (direction == _BACKWARD))
        site_index = bisect_right(self._sites, position) - 1 + direction
        while (
            0 <= site_index < len(self._sites)
            and start <= self._sites[site_index] <= end
        ):
            if next_edges := self._leaving.get((self._sites[site_index], direction)):
                return next_edges
            site_index += direction
        return []

    def _leads_to(self, edge: Interval, target: Interval) -> bool:
        frontier, visited = {edge}, set()
        while frontier and target not in frontier:
            visited |= frontier
            frontier = {
                successor
                for current in frontier
                if current[1] < target[0]
                for successor in self._onward(current, _FORWARD)
            } - visited
        return bool(frontier)

    def _choose(self, candidates: list[Interval], path: list[Interval]) -> Interval:
        def score(candidate: Interval) -> tuple:
            n_conflicts = sum(self._exclude(edge, candidate) for edge in path)
            return -n_conflicts, self._left_over[candidate], self._flow[candidate]

        return max(candidates, key=score) if len(candidates) > 1 else candidates[0]

    def _exclude(self, edge_a: Interval, edge_b: Interval) -> bool:
        """Check whether two edges conflict: each co-occurs far more often with an edge that overlaps the other."""
        return self._prefers_a_rival(edge_a, edge_b) and self._prefers_a_rival(
            edge_b, edge_a
        )

    def _prefers_a_rival(self, edge: Interval, other: Interval) -> bool:
        cooccurrences = self._together[edge]
        competing_counts = [
            n
            for (start, end), n in cooccurrences.items()
            if start <= other[1] and other[0] <= end
        ]
        return 100 * cooccurrences[other] < self._min_percent * max(
            competing_counts, default=0
        )
