"""Test graph and similarity algorithms against brute-force references on long paths, cycles and hubs."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from changetide.operators.chains import resolve_chain_ends
from changetide.operators.graphs import connected_components, shortest_paths
from changetide.operators.pagerank import page_rank
from changetide.operators.similarity import band_signatures, similar_sets
from changetide.plans.activity import coediting_components, editor_influence
from tests.support import row_multiset, make_df, run_sql, settings

SMALL_SLICES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}


def bfs_distances(edges):
    """Compute all-pairs shortest path lengths with a breadth-first search from every node."""
    adjacency, distances = defaultdict(set), {}
    for source, target in edges:
        adjacency[source].add(target)
    for start in list(adjacency):
        visited, frontier, distance = {start}, {start}, 0
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            distances |= {(start, node): distance for node in frontier}
    return distances


def merge_cliques(cliques):
    groups = []
    for clique in cliques:
        overlapping = [group for group in groups if group & set(clique)]
        groups = [group for group in groups if group not in overlapping] + [
            frozenset(clique).union(*overlapping)
        ]
    return set(groups)


def exact_page_rank(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transitions[node_index[target], node_index[source]] = 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_resolves_chain_ends_across_batches(spark):
    rng, links, expected = Random(8), [], []
    for key, lookback in (("path", 1), ("tree", 40), ("hub", None)):
        nodes, chain_ends = rng.sample(range(2**62, 2**62 + 1000), 200), {}
        for index, node in enumerate(nodes):
            parent = (
                rng.choice(
                    nodes[max(0, index - lookback) : index] if lookback else nodes[:1]
                )
                if index
                else None
            )
            chain_ends[node] = (
                (node, 0)
                if parent is None
                else (chain_ends[parent][0], chain_ends[parent][1] + 1)
            )
            links.append((key, node, parent))
        expected += [(key, node, *end) for node, end in chain_ends.items()]
    with settings(spark, SMALL_SLICES):
        assert row_multiset(
            resolve_chain_ends(
                make_df(spark, "key string, node bigint, link bigint", links), ["key"]
            )
        ) == row_multiset(expected)


def test_resolve_chain_ends_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_chain_ends(
            make_df(
                spark,
                "key string, node bigint, link bigint",
                [("k", 1, 2), ("k", 2, 1)],
            ),
            ["key"],
        )


def test_shortest_paths_match_bfs_on_long_cycle_and_random_subgraph(spark):
    rng = Random(13)
    edges = [(node, (node + 1) % 40) for node in range(40)] + [
        (3, 11),
        (20, 5),
        (7, 7),
        (50, 0),
        (3, 11),
    ]
    edges += [(rng.randrange(100, 220), rng.randrange(100, 220)) for _ in range(400)]
    expected = [
        (*endpoints, distance) for endpoints, distance in bfs_distances(edges).items()
    ]
    assert row_multiset(
        shortest_paths(make_df(spark, "source int, target int", edges))
    ) == row_multiset(expected)


def test_connected_components_merge_across_batches(spark):
    rng = Random(9)
    edges = [(f"path {node:03}", f"path {node + 1:03}") for node in range(150)]
    edges += [("hub", f"spoke {node}") for node in range(100)] + [("alone", "alone")]
    edges += [
        (f"loose {rng.randrange(150)}", f"loose {rng.randrange(150)}")
        for _ in range(80)
    ]
    with settings(spark, SMALL_SLICES):
        roots = connected_components(
            make_df(spark, "source string, target string", edges), edges_per_slice=25
        ).collect()
    components = defaultdict(set)
    for node, root in roots:
        components[root].add(node)
    assert set(map(frozenset, components.values())) == merge_cliques(edges)
    assert len(roots) == len({node for edge in edges for node in edge})


def test_page_rank_converges_with_closed_cycles_and_dangling_nodes(spark):
    rng = Random(10)
    edges = {(rng.randrange(60), rng.randrange(80)) for _ in range(150)} | {
        (node, 0) for node in range(1, 40)
    }
    edges |= {(70, 71), (71, 70), (72, 73), (73, 74), (74, 72)}
    nodes_df = make_df(spark, "node int", [(node,) for node in range(85)])
    scores_df = page_rank(
        nodes_df, make_df(spark, "source int, target int", edges), links_per_shard=2
    )
    assert dict(scores_df.collect()) == pytest.approx(
        exact_page_rank(range(85), edges), rel=1e-8
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng, sets = Random(11), {}
    for owner in range(250):
        base = rng.choice(list(sets.values())) if sets and rng.random() < 0.4 else set()
        extra = {
            str(int(rng.paretovariate(0.4)))
            for _ in range(rng.randrange(3 if base else 16))
        }
        sets[f"owner {owner}"] = {
            item for item in sorted(base) if rng.random() < 0.85
        } | extra
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(owner for owner in sets if len(sets[owner]) >= 5), 2
        )
    ]
    expected = [pair for pair in expected if pair[-1] >= threshold]
    members_df = make_df(
        spark,
        "owner string, item string",
        [(owner, item) for owner in sets for item in sets[owner]],
    )
    assert expected and row_multiset(
        similar_sets(members_df, threshold, 5)
    ) == row_multiset(expected)


def test_signature_count_does_not_grow_with_shared_page_count(spark):
    def count_signatures(num_pages):
        members_df = spark.range(34 * num_pages).selectExpr(
            "string(id % 34) AS owner", "string(id div 34) AS item"
        )
        assert (
            similar_sets(members_df, 0.5, 5)
            .filter(f"shared = {num_pages} AND jaccard = 1")
            .count()
            == 34 * 33 // 2
        )
        return band_signatures(members_df, 0.5, 5).count()

    assert count_signatures(500) == count_signatures(1000) < 34 * 100


def test_large_sets_match_at_exact_threshold(spark):
    spans = {"a": (0, 45_000), "b": (15_000, 60_000), "c": (30_001, 75_001)}
    rows = [
        (owner, str(item)) for owner, span in spans.items() for item in range(*span)
    ]
    assert row_multiset(
        similar_sets(make_df(spark, "owner string, item string", rows), 0.5, 5)
    ) == row_multiset([("a", "b", 30_000, 0.5)])


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_coediting_components_match_merged_cliques(spark, data_dir):
    editors_sql = """SELECT list("user") FROM change_history
                 WHERE NOT bot AND namespace = 0 AND type IN ('edit', 'new')
                   AND "user" IS NOT NULL AND wiki IS NOT NULL AND title IS NOT NULL GROUP BY wiki, title"""
    groups = merge_cliques(
        users for (users,) in row_multiset(run_sql(data_dir, editors_sql))
    )
    expected = [(user, min(group), len(group)) for group in groups for user in group]
    assert row_multiset(coediting_components(spark, data_dir)) == row_multiset(expected)


def test_editor_influence_matches_exact_page_rank(spark, data_dir):
    valid_edits_cte = """WITH usable AS (SELECT * FROM change_history
                WHERE NOT bot AND wiki IS NOT NULL AND "user" IS NOT NULL AND revision.new IS NOT NULL)"""
    edges_sql = """SELECT DISTINCT b.user AS source, a.user AS target FROM usable AS a JOIN usable AS b
                 ON a.wiki = b.wiki AND b.revision.old = a.revision.new AND a.user <> b.user"""
    nodes = [
        user
        for (user,) in row_multiset(
            run_sql(data_dir, f'{valid_edits_cte} SELECT "user" FROM usable')
        )
    ]
    edges = list(row_multiset(run_sql(data_dir, f"{valid_edits_cte} {edges_sql}")))
    editors = editor_influence(spark, data_dir).collect()
    assert {row.user: row.score for row in editors} == pytest.approx(
        exact_page_rank(nodes, edges), rel=1e-8
    )
    assert Counter({row.user: row.followers for row in editors}) == Counter(
        target for _, target in edges
    )
