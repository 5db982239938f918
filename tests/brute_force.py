"""Pure-Python reference implementations of the graph metrics, for graphs that fit in memory."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cached_property
from itertools import combinations


class SmallGraph:
    def __init__(self, rows):
        self.edges = {
            (min(row), max(row)) for row in rows if None not in row and row[0] != row[1]
        }
        self.around = defaultdict(set)
        for edge in self.edges:
            for vertex, neighbor in (edge, edge[::-1]):
                self.around[vertex].add(neighbor)
        self.degree = {
            vertex: len(neighbors) for vertex, neighbors in self.around.items()
        }

    def common(self, u, v):
        return self.around.get(u, set()) & self.around.get(v, set())

    @cached_property
    def triangles(self):
        return {
            tuple(sorted((*edge, apex)))
            for edge in self.edges
            for apex in self.common(*edge)
        }

    @cached_property
    def support(self):
        return {edge: len(self.common(*edge)) for edge in self.edges}

    @cached_property
    def triangles_at(self):
        return Counter(vertex for triangle in self.triangles for vertex in triangle)

    @property
    def overlapping_pairs(self):
        """Number of ordered triangle pairs that share an edge. These pairs drive the sampling variance."""
        return sum(support * (support - 1) for support in self.support.values())

    def clustering(self, vertex):
        degree = self.degree[vertex]
        return (
            2 * self.triangles_at[vertex] / (degree * (degree - 1))
            if degree > 1
            else 0.0
        )

    def estimate(self, coloring):
        monochromatic_count = sum(
            len({vertex_color(vertex, coloring) for vertex in triangle}) == 1
            for triangle in self.triangles
        )
        return monochromatic_count * coloring.num_colors**2

    def k_truss(self, k):
        return SmallGraph(
            edge for edge, truss in self.truss_numbers.items() if truss >= k
        )

    @cached_property
    def core_numbers(self):
        return compute_peeling_numbers(self.edges)

    @cached_property
    def truss_numbers(self):
        peeling_numbers = compute_peeling_numbers(
            tuple(combinations(triangle, 2)) for triangle in self.triangles
        )
        return {edge: peeling_numbers.get(edge, 0) + 2 for edge in self.edges}

    def components(self):
        """Map each vertex to the smallest vertex in its connected component."""
        component_ids = {}
        for root in sorted(self.around):
            stack = [root]
            while stack:
                if (vertex := stack.pop()) not in component_ids:
                    component_ids[vertex] = root
                    stack += self.around[vertex]
        return component_ids

    def triangle_communities(self):
        adjacent_edge_pairs = (
            pair
            for triangle in self.triangles
            for pair in combinations(combinations(triangle, 2), 2)
        )
        return SmallGraph(adjacent_edge_pairs).components()


def compute_peeling_numbers(groups):
    """Return each item's peeling number.

    For k = 1, 2, ..., repeatedly remove an item that is in at most k groups, along with those groups,
    and assign it k.
    """
    groups_by_item = defaultdict(set)
    peeling_numbers = {}
    k = 0
    for group in groups:
        for item in group:
            groups_by_item[item].add(group)
    while len(peeling_numbers) < len(groups_by_item):
        k += 1
        stack = list(groups_by_item)
        while stack:
            if (item := stack.pop()) not in peeling_numbers and len(
                groups_by_item[item]
            ) <= k:
                peeling_numbers[item] = k
                for group in list(groups_by_item[item]):
                    stack += group
                    for member in group:
                        groups_by_item[member].remove(group)
    return peeling_numbers


def vertex_color(vertex, coloring):
    return (coloring.a * vertex + coloring.b) % coloring.p % coloring.num_colors


def get_valid_changes(changes):
    """Return distinct valid changes as ``(edge, op, changed_at, arrived_at, id)``, sorted by ``changed_at, id``."""
    valid_changes = {
        row
        for row in changes
        if None not in row and row[1] != row[2] and row[3] in ("add", "remove")
    }
    sorted_changes = sorted(valid_changes, key=lambda row: (row[4], row[0]))
    return [
        ((min(src, dst), max(src, dst)), *rest, change_id)
        for change_id, src, dst, *rest in sorted_changes
    ]


def apply_edge_changes(base_graph, changes):
    edges = set(base_graph.edges)
    for edge, op, *_ in get_valid_changes(changes):
        (edges.add if op == "add" else edges.discard)(edge)
    return SmallGraph(edges)


def roc_auc(scores_and_labels):
    """Compute ROC AUC from ``(score, label)`` pairs: the probability that a positive outscores a negative.

    Ties count as half.
    """
    scores_and_labels = list(scores_and_labels)
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target_label]
        for target_label in (1, 0)
    )
    return sum((x > y) + (x == y) / 2 for x in positives for y in negatives) / (
        len(positives) * len(negatives)
    )
