"""Single-machine reference implementations of the graph algorithms, used to verify the Spark jobs."""

import heapq
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np

from chordloom.plans.ties_sql import DIRECTED_WEIGHTS
from tests.compare import to_tuples, run_sql


class Network:
    def __init__(self, input_dir: str):
        self.kinds = dict(
            to_tuples(run_sql("SELECT artist_id, artist_type FROM artists", input_dir))
        )
        self.ids = sorted(self.kinds)
        self.guests = {node: {} for node in self.ids}
        self.partners = {node: Counter() for node in self.ids}
        for host, guest, weight in sorted(
            to_tuples(
                run_sql(DIRECTED_WEIGHTS, input_dir), "src_id", "dst_id", "weight"
            )
        ):
            self.guests[host][guest] = weight
            self.partners[host][guest] += weight
            self.partners[guest][host] += weight
        self.strength = {node: self.partners[node].total() for node in self.ids}
        self.by_strength = sorted(self.ids, key=lambda node: -self.strength[node])
        self.focus = next(
            (node for node in self.by_strength if self.kinds[node] == "Person"), None
        )

    def as_matrix(self, adjacency: dict) -> np.ndarray:
        node_index = {node: i for i, node in enumerate(self.ids)}
        matrix = np.zeros((len(node_index), len(node_index)))
        for node, weights in adjacency.items():
            matrix[node_index[node], [node_index[neighbor] for neighbor in weights]] = (
                list(weights.values())
            )
        return matrix


get_cached_network = cache(Network)


def bfs_from_seeds(seeds, adjacency) -> dict:
    """Map each reachable node to its hop count and its predecessor with the lowest ID."""
    visited = {seed: (0, None) for seed in seeds}
    frontier = sorted(seeds)
    while frontier:
        next_frontier = []
        for node in frontier:
            for neighbor in adjacency.get(node, ()):
                if neighbor not in visited:
                    visited[neighbor] = (visited[node][0] + 1, node)
                    next_frontier.append(neighbor)
        frontier = sorted(next_frontier)
    return visited


def components(adjacency) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for node in adjacency:
        if node not in component_by_node:
            component = set(bfs_from_seeds([node], adjacency))
            component_by_node |= dict.fromkeys(component, component)
    return component_by_node


def strongly_connected_components(adjacency) -> dict:
    reverse_adjacency = defaultdict(list)
    for node in adjacency:
        for neighbor in adjacency[node]:
            reverse_adjacency[neighbor].append(node)
    component_by_node = {}
    for node in adjacency:
        if node not in component_by_node:
            component = (
                bfs_from_seeds([node], adjacency).keys()
                & bfs_from_seeds([node], reverse_adjacency).keys()
            )
            component_by_node |= dict.fromkeys(component, component)
    return component_by_node


def core_numbers(adjacency) -> dict:
    degrees = {node: len(neighbors) for node, neighbors in adjacency.items()}
    cores = {}
    k = 0
    while degrees:
        node = min(degrees, key=degrees.get)
        k = cores[node] = max(k, degrees.pop(node))
        for neighbor in adjacency[node].keys() & degrees.keys():
            degrees[neighbor] -= 1
    return cores


def spanning_forest(adjacency) -> list[tuple]:
    trees = {node: {node} for node in adjacency}
    forest_edges = []
    for cost, a, b in sorted(
        (-w, a, b) for a in adjacency for b, w in adjacency[a].items() if a < b
    ):
        smaller, larger = sorted((trees[a], trees[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            trees |= dict.fromkeys(smaller, larger)
            forest_edges.append((a, b, -cost))
    return forest_edges


def label_propagation(adjacency, iterations: int) -> dict:
    labels = {node: node for node in adjacency}
    for _ in range(iterations):
        votes = {
            node: Counter(labels[voter] for voter in (node, *adjacency[node]))
            for node in adjacency
        }
        labels = {
            node: min(counts, key=lambda label: (-counts[label], label))
            for node, counts in votes.items()
        }
    return labels


def shortest_path_distances(source, adjacency) -> dict:
    distances, queue = {}, [(0.0, source)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbor, weight in adjacency[node].items():
                heapq.heappush(queue, (distance + 1 / weight, neighbor))
    return distances


def personalized_pagerank(weights: np.ndarray, restart: np.ndarray) -> np.ndarray:
    row_sums = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        row_sums > 0, weights / np.maximum(row_sums, 1), restart
    )
    return np.linalg.solve(
        np.eye(len(restart)) - 0.85 * transition_matrix.T, 0.15 * restart
    )


def betweenness(adjacency) -> dict:
    scores = dict.fromkeys(adjacency, 0.0)
    n = len(adjacency)
    for source in adjacency:
        order, hops, path_counts = [source], {source: 0}, Counter({source: 1})
        for node in order:
            for neighbor in adjacency[node]:
                if neighbor not in hops:
                    hops[neighbor] = hops[node] + 1
                    order.append(neighbor)
                if hops[neighbor] == hops[node] + 1:
                    path_counts[neighbor] += path_counts[node]
        dependency = {}
        for node in reversed(order[1:]):
            successors = [
                neighbor
                for neighbor in adjacency[node]
                if hops[neighbor] == hops[node] + 1
            ]
            dependency[node] = sum(
                path_counts[node] / path_counts[succ] * (1 + dependency[succ])
                for succ in successors
            )
            scores[node] += dependency[node] / max((n - 1) * (n - 2), 1)
    return scores


def modularity(adjacency, labels) -> float:
    internal_weight, volumes = 0, Counter()
    for node, weights in adjacency.items():
        volumes[labels[node]] += weights.total()
        internal_weight += sum(
            weight
            for neighbor, weight in weights.items()
            if labels[neighbor] == labels[node]
        )
    return internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def louvain_modularity(adjacency) -> float:
    """Return the modularity achieved by sequential Louvain, which moves one node at a time."""
    labels = {node: node for node in adjacency}
    volumes = Counter({node: weights.total() for node, weights in adjacency.items()})
    total, moved = volumes.total(), True
    while moved:
        moved = False
        for node, weights in adjacency.items():
            volumes[labels[node]] -= weights.total()
            label_weights = Counter({labels[node]: 1e-9})
            for neighbor in weights.keys() - {node}:
                label_weights[labels[neighbor]] += weights[neighbor]
            best = max(
                sorted(label_weights),
                key=lambda label: label_weights[label]
                - weights.total() * volumes[label] / total,
            )
            moved |= best != labels[node]
            labels[node] = best
            volumes[best] += weights.total()
    if len(set(labels.values())) == len(labels):
        return modularity(adjacency, labels)
    community_graph = {label: Counter() for label in labels.values()}
    for node, weights in adjacency.items():
        for neighbor, weight in weights.items():
            community_graph[labels[node]][labels[neighbor]] += weight
    return louvain_modularity(community_graph)


def count_crossings(chords, positions) -> int:
    spans = [sorted((positions[i], positions[j])) for i, j in chords]
    return sum(
        a < c < b < d or c < a < d < b for (a, b), (c, d) in combinations(spans, 2)
    )


def auc(positives, negatives) -> float:
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.mean() / 2 / len(negatives))
