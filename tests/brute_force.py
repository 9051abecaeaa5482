"""Pure-Python reference implementation of the algorithm, and generators for small edge-case inputs."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

EDGES_SCHEMA = "album string, tag string"
GRAPH_SCHEMA = "node string, via string"
STEPS_SCHEMA = "tree int, depth int, child string, via string, parent string"
LINKS_SCHEMA = "tree int, depth int, child string, parent string"

# Synthetic ids that resemble sentinel values, numbers or padding, or that sort differently in UTF-16.
EDGE_CASE_IDS = [
    "",
    "End",
    "not found",
    "null",
    "-1",
    "7",
    "07",
    "7 ",
    "9",
    "10",
    "音乐",
    "～",
    "🎲",
    "a'\\\t",
]


def ids(n: int) -> list[str]:
    return (EDGE_CASE_IDS + [f"v{i}" for i in range(n)])[:n]


def make_skewed_graph(
    seed: int, n_nodes: int = 40, n_vias: int = 16, n_edges: int = 130
) -> list[tuple[str, str]]:
    """Generate edges with duplicates, where one hot node and one hot via each appear in about a third of them."""
    rng = random.Random(seed)

    def sample_endpoint(candidates: list[str]) -> str:
        return candidates[0] if rng.random() < 1 / 3 else rng.choice(candidates)

    return [
        (sample_endpoint(ids(n_nodes)), sample_endpoint(ids(n_vias)))
        for _ in range(n_edges)
    ] + [("alone", "only here")]


def make_skewed_links(
    seed: int, n_leaves: int = 60, n_trees: int = 4, max_depth: int = 4
) -> list[tuple]:
    """Generate a forest with wide nodes, walks that end early, leaves that always merge and an isolated leaf."""
    rng, node_ids = random.Random(seed), ids(n_leaves)
    links = []
    for tree in range(n_trees):
        walkers = node_ids
        links += [
            (tree, 1, "alone", "alone"),
            (tree, 1, "pair a", "pair a"),
            (tree, 1, "pair b", "pair a"),
        ]
        for depth in range(1, max_depth + 1):
            parents = {
                walker: (
                    node_ids[0]
                    if rng.random() < 0.3 or walker in node_ids[-8:]
                    else rng.choice(node_ids)
                )
                for walker in walkers
                if depth == 1 or rng.random() < 0.85
            }
            links += [(tree, depth, child, parent) for child, parent in parents.items()]
            walkers = sorted(set(parents.values()))
    return links


def draw(seed: int, tree: int, depth: int, hop: str, node: str) -> int:
    return int(
        hashlib.md5(f"{seed}|{tree}|{depth}|{hop}|{node}".encode()).hexdigest()[:15], 16
    )


def replay_walks(
    edges: list[tuple],
    n_trees: int,
    max_depth: int,
    choose_step,
    distinct_second_hop: bool = False,
) -> list[tuple]:
    """Return the steps of a forest; `choose_step(tree, depth, node, vias, eligible)` returns `(via, parent)`."""
    vias_by_node = defaultdict(list)
    nodes_by_via = defaultdict(Counter)
    for node, via in sorted(edges):
        vias_by_node[node].append(via)
        nodes_by_via[via][node] = (
            1 if distinct_second_hop else nodes_by_via[via][node] + 1
        )
    steps = []
    for tree in range(n_trees):
        walkers = {node: Counter([node]) for node in vias_by_node}
        for depth in range(1, max_depth + 1):
            next_walkers = {}
            for node, visits in walkers.items():
                excluded = visits if depth > 1 else Counter()
                eligible = {
                    via: sorted((nodes_by_via[via] - excluded).elements())
                    for via in set(vias_by_node[node])
                }
                via, parent = choose_step(
                    tree, depth, node, vias_by_node[node], eligible
                )
                steps.append((tree, depth, node, via, parent))
                if parent is not None:
                    next_walkers.setdefault(parent, Counter([parent])).update(visits)
            walkers = next_walkers
    return steps


def walk(
    edges: list[tuple],
    n_trees: int,
    max_depth: int,
    seed: int = 42,
    distinct_second_hop: bool = False,
):
    def choose_step(tree, depth, node, vias, eligible):
        via = vias[draw(seed, tree, depth, "via", node) % len(vias)]
        candidates = eligible[via]
        return via, (
            candidates[draw(seed, tree, depth, "node", node) % len(candidates)]
            if candidates
            else None
        )

    return replay_walks(edges, n_trees, max_depth, choose_step, distinct_second_hop)


def assert_valid_walk(
    steps: list[tuple], edges: list[tuple], n_trees: int, max_depth: int
) -> None:
    """Assert that every walker takes exactly one step and that the step is valid. A null via matches any via."""
    steps_by_key = {step[:3]: step[3:5] for step in steps}

    def choose_step(tree, depth, node, vias, eligible):
        via, parent = steps_by_key[tree, depth, node]
        assert any(
            parent in (eligible[via_id] or [None])
            for via_id in (vias if via is None else [via])
        )
        return via, parent

    assert len(replay_walks(edges, n_trees, max_depth, choose_step)) == len(steps)


def repair(
    stored_steps: list[tuple],
    edges: list[tuple],
    old_edges: list[tuple],
    max_depth: int,
    seed: int = 42,
):
    """Replay every walk on `edges`, flagging each step that had to be resampled."""
    changed_edges = (Counter(edges) - Counter(old_edges)) + (
        Counter(old_edges) - Counter(edges)
    )
    old_steps = {step[:3]: step[3:] for step in stored_steps}
    new_steps = {}
    resampled_flags = []

    def collect_visits(steps: dict, tree: int, depth: int, node: str) -> set:
        children = [
            child
            for (t, d, child), (_, parent) in steps.items()
            if (t, d, parent) == (tree, depth, node)
        ]
        return {(node, depth)}.union(
            *(collect_visits(steps, tree, depth - 1, child) for child in children)
        )

    def choose_step(tree, depth, node, vias, eligible):
        via, parent = old_steps.get((tree, depth, node), (None, None))
        reuse_via = via is not None and all(
            node != endpoint for endpoint, _ in changed_edges
        )
        same_visits = collect_visits(
            old_steps, tree, depth - 1, node
        ) == collect_visits(new_steps, tree, depth - 1, node)
        resampled_flags.append(
            not (
                reuse_via
                and same_visits
                and all(via != endpoint for _, endpoint in changed_edges)
            )
        )
        if resampled_flags[-1]:
            via = (
                via
                if reuse_via
                else vias[draw(seed, tree, depth, "via", node) % len(vias)]
            )
            candidates = eligible[via]
            parent = (
                candidates[draw(seed, tree, depth, "node", node) % len(candidates)]
                if candidates
                else None
            )
        new_steps[tree, depth, node] = via, parent
        return via, parent

    steps = replay_walks(
        edges, len({step[0] for step in stored_steps}), max_depth, choose_step
    )
    return [(*step, is_resampled) for step, is_resampled in zip(steps, resampled_flags)]


def paths(links: list[tuple]) -> dict[tuple[int, str], list[str]]:
    """Map each `(tree, leaf)` to the vertices on its path, ordered by depth from 0."""
    parents = {link[:3]: link[3] for link in links}
    result = {}
    for tree, depth, leaf, _ in links:
        if depth == 1:
            result[tree, leaf] = path = [leaf]
            while (tree, len(path), path[-1]) in parents:
                path.append(parents[tree, len(path), path[-1]])
    return result


def steps_to_links(steps: list[tuple]) -> list[tuple]:
    return [
        (tree, depth, child, parent)
        for tree, depth, child, _, parent in steps
        if parent is not None
    ]


def scores(
    links: list[tuple], decay: str = "0.8", cumulative: bool = False
) -> dict[str, dict[str, Fraction]]:
    """Compute exact similarity scores between each leaf and the leaves it shares an ancestor with."""
    parents = {link[:3]: link[3] for link in links}
    leaves_by_ancestor = defaultdict(list)
    result = {}
    for tree, depth, leaf, _ in links:
        if depth == 1:
            result[leaf], node = defaultdict(Fraction), leaf
            while (tree, depth, node) in parents:
                leaves_by_ancestor[tree, depth, parents[tree, depth, node]].append(
                    (leaf, node)
                )
                depth, node = depth + 1, parents[tree, depth, node]
    n_trees = len({link[0] for link in links})
    for (_, depth, _), members in leaves_by_ancestor.items():
        contribution = Fraction(decay) ** depth / n_trees
        for src, src_branch in members:
            for dst, dst_branch in members:
                if cumulative or src_branch != dst_branch:
                    result[src][dst] += contribution
    return result


def top_k(all_scores: dict, k: int, targets=None) -> dict[str, list[tuple[str, float]]]:
    def rank_targets(dst_scores: dict) -> list[str]:
        return sorted(
            (dst for dst in dst_scores if targets is None or dst in targets),
            key=lambda dst: (-dst_scores[dst], dst),
        )

    return {
        src: [(dst, float(dst_scores[dst])) for dst in rank_targets(dst_scores)[:k]]
        for src, dst_scores in all_scores.items()
    }


def assert_approx_top_k(
    rows: list[tuple], all_scores: dict, k: int, tolerance: float
) -> None:
    """Assert that top-k lists are complete, correctly scored, sorted and within `tolerance` of exact at each rank."""
    rankings = defaultdict(list)
    for src, _, dst, score, *_ in sorted(rows):
        assert math.isclose(score, all_scores[src].get(dst, 0))
        rankings[src].append((-all_scores[src][dst], dst))
    for src, exact_ranking in top_k(all_scores, k).items():
        assert rankings[src] == sorted(set(rankings[src]))
        for (negated_score, _), (_, exact_score) in zip(
            rankings[src], exact_ranking, strict=True
        ):
            assert float(-negated_score) >= (1 - tolerance) * exact_score


def to_ranked_rows(rankings: dict) -> list[tuple]:
    return [
        (src, rank, *entry)
        for src, entries in rankings.items()
        for rank, entry in enumerate(entries, 1)
    ]
