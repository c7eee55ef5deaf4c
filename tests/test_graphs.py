"""Tests for graph algorithms and set similarity against plain Python reference results."""

from itertools import combinations, pairwise
from random import Random

import pytest

from tests.comparison import assert_same_rows, rows, run_sql
from tests.rows import make_dataframe, request
from trawlwatch.analytics.similarity import find_similar_addresses
from trawlwatch.operators.graphs import (
    connected_components,
    forest_roots,
    hop_distances,
)
from trawlwatch.queries.definitions import build_sql_definition
from trawlwatch.queries.links import similar_crawlers
from trawlwatch.sources.frames import create_small_dataframe


def make_pairs_df(spark, data_type, columns, pairs):
    schema = ", ".join(f"{column} {data_type}" for column in columns)
    return create_small_dataframe(
        spark, schema, [dict(zip(columns, pair)) for pair in pairs]
    )


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(200), 200)
    star = range(200, 300)
    cycle = [300, 302, 301]
    edges = [
        *pairwise(chain),
        *[(299, node) for node in star[:-1]],
        *pairwise(cycle * 2),
    ]
    components_df = connected_components(
        make_pairs_df(spark, "int", ["node", "neighbour"], edges)
    )
    assert rows(components_df) == sorted(
        (node, min(nodes)) for nodes in (chain, star, cycle) for node in nodes
    )


def test_finds_roots_and_depths_in_deep_forest(spark):
    rng = Random(1)
    expected = {0: (None, 0, 0), 1: (None, 1, 0), 2: (None, 2, 0)}
    for node in range(3, 300):
        parent = rng.choice([node - 1, node - 1, node - 2])
        expected[node] = (parent, expected[parent][1], expected[parent][2] + 1)
    edges = [(node, parent) for node, (parent, _, _) in expected.items()]
    roots_df = forest_roots(make_pairs_df(spark, "int", ["node", "parent"], edges))
    assert rows(roots_df) == [
        (node, *attributes) for node, attributes in expected.items()
    ]


def test_hop_distances_use_shortest_path_and_ignore_cycles(spark):
    edges = ["ab", "ab", "bc", "cd", "ad", "de", "ea", "ee", "xa", "xy", "yx"]
    distances_df = hop_distances(
        make_pairs_df(spark, "string", ["source", "target"], edges), "a"
    )
    assert rows(distances_df) == [("a", 0), ("b", 1), ("c", 2), ("d", 1), ("e", 2)]


def test_hop_distances_handle_long_chain_with_back_edges(spark):
    chain = "abcdefghijklmnop"
    edges = [
        *pairwise(chain),
        *[(later, earlier) for earlier, later in combinations(chain, 2)],
    ]
    distances_df = hop_distances(
        make_pairs_df(spark, "string", ["source", "target"], edges), "a"
    )
    assert rows(distances_df) == [(node, hops) for hops, node in enumerate(chain)]


def test_hop_distances_job_count_is_bounded_for_deep_pagination(spark, job_count):
    pages = ["/", *(f"/list/{number}" for number in range(1, 1001))]
    bidirectional_edges = [*pairwise(pages), *pairwise(reversed(pages))]
    edges_df = make_pairs_df(spark, "string", ["source", "target"], bidirectional_edges)
    assert dict(rows(hop_distances(edges_df, "/"))) == {
        page: hops for hops, page in enumerate(pages)
    }
    assert job_count() < 30


def test_hop_distances_are_independent_of_block_size(spark):
    rng = Random(1)
    edges = [
        (str(node), str(node + rng.randint(-4, 9)))
        for node in range(60)
        for _ in range(4)
    ]
    expected, queue = {"0": 0}, ["0"]
    for node in queue:
        for target in {
            target for source, target in edges if source == node
        } - expected.keys():
            expected[target] = expected[node] + 1
            queue.append(target)
    distances_df = hop_distances(
        make_pairs_df(spark, "string", ["source", "target"], edges), "0", 50
    )
    assert rows(distances_df) == sorted(expected.items()) and max(expected.values()) > 8


def assert_finds_every_similar_pair(spark, path_sets, **options):
    expected = [
        (
            a,
            b,
            len(path_sets[a]),
            len(path_sets[b]),
            len(overlap),
            len(overlap) / len(path_sets[a] | path_sets[b]),
        )
        for a, b in combinations(sorted(path_sets), 2)
        if 10 * len(overlap := path_sets[a] & path_sets[b])
        >= 7 * len(path_sets[a] | path_sets[b])
        and min(len(path_sets[a]), len(path_sets[b])) >= 20
    ]
    requests = [
        request(0, src_ip=ip, path=f"/{path}")
        for ip in path_sets
        for path in path_sets[ip]
    ]
    edge_cases = [
        request(0, src_ip=None),
        request(0, src_ip="small", path=None),
        *requests[:30],
    ]
    requests_df = make_dataframe(spark, "request_events", requests + edge_cases)
    assert (
        rows(find_similar_addresses(requests_df, **options)) == expected
        and len(expected) > 200
    )


@pytest.mark.parametrize("block_sets", [1000, 7])
def test_finds_all_similar_pairs_in_dense_clusters_with_duplicate_sets(
    spark, block_sets
):
    rng = Random(1)
    path_sets = {
        f"{cluster}.{member}": set(
            rng.sample(range(30 * cluster, 30 * cluster + 30), 23)
        )
        for cluster in range(6)
        for member in range(60)
    }
    path_sets |= {
        f"{ip} clone {n}": path_sets[ip]
        for ip in list(path_sets)[:6]
        for n in range(30)
    }
    assert_finds_every_similar_pair(spark, path_sets, block_sets=block_sets)


def test_finds_similar_addresses_with_exact_jaccard_similarity(spark):
    rng = Random(1)
    path_sets = {"small": set(range(19)), "small twin": set(range(19))}
    path_sets |= {
        "seven": set(range(21)),
        "tenths": set(range(30)),
        "twin": set(range(30)),
    }
    for cluster in range(25):
        path_pool = [*range(10), *rng.sample(range(30, 600), 25)]
        for member in range(6):
            path_sets[f"{cluster}.{member}"] = set(
                rng.sample(path_pool, rng.randint(27, 33))
            )
    assert_finds_every_similar_pair(spark, path_sets)


def test_similar_crawlers_match_all_pairs_comparison_on_sample_data(spark, sample_data):
    tables = sample_data / "sf0.01"
    expected = run_sql(tables, build_sql_definition("similar_address_pairs"))
    assert expected.num_rows
    assert_same_rows(similar_crawlers(spark, str(tables)), expected)
