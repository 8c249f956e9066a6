"""Test graph operators against brute force on small graphs with self-loops, ties and parallel edges."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from ledgerlake.operators.graph import (
    connected_components,
    find_earliest_arrivals,
    page_rank,
    find_temporal_triangles,
)

HOUR = 3600


def random_edges(nodes, count):
    """Generate random (id, src, dst, epoch seconds) edges spanning three days."""
    rng = random.Random(count)
    return [
        (
            edge_id,
            rng.randrange(nodes),
            rng.randrange(nodes),
            2 * HOUR * rng.randrange(36),
        )
        for edge_id in range(count)
    ]


def make_edges_df(spark, edges):
    df = spark.createDataFrame(edges, "id long, src long, dst long, time long")
    return df.selectExpr("id", "src", "dst", "timestamp_seconds(time) AS time")


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(200, 220)), (900, 900)]
    actual = connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    ).collect()
    expected_star = [(node, 200) for node in [*range(201, 220), 500]]
    assert sorted(actual) == [(node, 0) for node in range(1, 100)] + expected_star


def test_page_rank_with_high_degree_nodes_split_into_chunks(spark, monkeypatch):
    monkeypatch.setattr("ledgerlake.operators.graph._EDGES_PER_PART", 2)
    edges = random_edges(nodes=15, count=25)
    nodes = {node for _, src, dst, _ in edges for node in (src, dst)}
    out_degree = Counter(src for _, src, _, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(10):
        dangling_share = sum(
            score for node, score in scores.items() if not out_degree[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for _, src, dst, _ in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    assert nodes - set(out_degree)
    actual = page_rank(make_edges_df(spark, edges)).select("node", "score").collect()
    assert dict(actual) == pytest.approx(scores)


def test_earliest_arrivals(spark):
    edges = random_edges(nodes=25, count=90)
    sources = [0, 1]
    frontier, expected = [(source, -1) for source in sources], {}
    for hops in (1, 2, 3):
        frontier = [
            (d, t)
            for node, time in frontier
            for _, s, d, t in edges
            if s == node and t > time
        ]
        for node, time in frontier:
            min_hops, earliest_arrival = expected.get(node, (hops, time))
            expected[node] = (min_hops, min(earliest_arrival, time))

    sources_df = spark.createDataFrame([(source,) for source in sources], "node long")
    arrivals_df = find_earliest_arrivals(
        make_edges_df(spark, edges), sources_df, max_hops=3
    )
    actual = arrivals_df.selectExpr("node", "(hops, unix_seconds(arrival))").collect()
    assert dict(actual) == expected


def test_temporal_triangles(spark):
    edges = random_edges(nodes=5, count=160)
    expected = []
    for edge_id, a, b, first_time in edges:
        closing_times = [
            third_time
            for _, second_src, c, second_time in edges
            if second_src == b and second_time > first_time and len({a, b, c}) == 3
            for _, third_src, third_dst, third_time in edges
            if (third_src, third_dst) == (c, a)
            and second_time < third_time <= first_time + 24 * HOUR
        ]
        if closing_times:
            expected.append((edge_id, len(closing_times), min(closing_times)))

    cycles_df = find_temporal_triangles(
        make_edges_df(spark, edges), timedelta(hours=24)
    )
    assert len(expected) > 50
    assert (
        sorted(cycles_df.selectExpr("id", "cycles", "bigint(closed_at)").collect())
        == expected
    )
