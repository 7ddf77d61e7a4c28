"""Compute source quotas and fill them by min-cost flow from groups of documents shared between sources.

The network has one node per source combination and per source, so its size does not grow with the corpus.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourceCombination = tuple[Source, ...]

# Number of piecewise-linear segments approximating the cost curve of one pass over a source combination.
SEGMENTS_PER_PASS = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight. Cap each source at ``max_repeats`` times its size and redistribute the excess."""
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    budget = Fraction(total)
    weight_sum = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            max_repeats * sizes[source], budget * active_weights[source] / weight_sum
        )
        targets[source], budget, weight_sum = (
            float(target),
            budget - target,
            weight_sum - active_weights[source],
        )
    return targets


def allocate_tokens(
    supplies: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[SourceCombination, dict[Source, int]]:
    """Solve a min-cost max-flow problem to allocate each source combination's tokens among its sources.

    Making r passes over a combination with n tokens costs about n * r**2, so unused text is preferred to
    repeated text and repeats are spread evenly. The cost curve is modeled as parallel edges of increasing
    cost into each combination; all other edges have zero cost. Any path from the cheapest such edge with
    residual capacity is therefore a cheapest augmenting path, so this is the successive shortest path algorithm.
    """
    network = _ResidualNetwork(quotas)
    allocated = Counter()
    for segment in range(1, max_repeats * SEGMENTS_PER_PASS + 1):
        for combo, supply in supplies.items():
            allocated[combo] += network.push(
                combo, supply * segment // SEGMENTS_PER_PASS - allocated[combo]
            )
    return {
        combo: {source: network.inflow[source][combo] for source in combo}
        for combo in supplies
    }


class _ResidualNetwork:
    """The residual network between source combinations and sources."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.inflow: dict[Source, Counter] = {source: Counter() for source in quotas}
        self._unmet = dict(quotas)
        self._dead_ends: set[Source] = set()
        # For each pair of sources, a stack of combinations whose flow to the first can be rerouted to the second.
        self._bridges: dict[Source, dict[Source, list[SourceCombination]]] = {
            source: defaultdict(list) for source in quotas
        }

    def push(self, combo: SourceCombination, capacity: int) -> int:
        """Push up to ``capacity`` more tokens from ``combo``, rerouting flow as needed. Return the amount pushed."""
        pushed = 0
        while pushed < capacity and (path := self._find_path(combo)):
            back_edges = [
                (node, source) for (_, source), (node, _) in zip(path, path[1:])
            ]
            end = path[-1][1]
            flow = min(
                capacity - pushed,
                self._unmet[end],
                *(self.inflow[source][node] for node, source in back_edges),
            )
            for edges, delta in ((path, flow), (back_edges, -flow)):
                for node, source in edges:
                    self._add(node, source, delta)
            self._unmet[end] -= flow
            pushed += flow
        return pushed

    def _add(self, combo: SourceCombination, source: Source, delta: int) -> None:
        if not self.inflow[source][combo]:
            for neighbor in combo:
                self._bridges[source][neighbor].append(combo)
        self.inflow[source][combo] += delta

    def _find_path(
        self, start: SourceCombination
    ) -> list[tuple[SourceCombination, Source]]:
        """Find an augmenting path to a source with unmet quota using BFS, and return its forward edges."""
        queue = deque(
            [(start, source)] for source in start if source not in self._dead_ends
        )
        visited = set(start)
        while queue:
            path = queue.popleft()
            source = path[-1][1]
            if self._unmet[source]:
                return path
            for neighbor, combos in self._bridges[source].items():
                while combos and not self.inflow[source][combos[-1]]:
                    combos.pop()
                if (
                    combos
                    and neighbor not in visited
                    and neighbor not in self._dead_ends
                ):
                    visited.add(neighbor)
                    queue.append([*path, (combos[-1], neighbor)])
        self._dead_ends |= visited
        return []
