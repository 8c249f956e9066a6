"""Graph algorithms on a DataFrame of edges from `src` to `dst`.

No step collects adjacency lists, so high-degree nodes cost no more than their edges. Iterations
checkpoint their state to scratch storage to truncate lineage and survive executor loss.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.measures import sum_or_zero
from ledgerlake.functions.utc import to_micros, time_bucket
from ledgerlake.operators.frames import cached, union_all
from ledgerlake.operators.joins import lookup
from ledgerlake.operators.sequences import (
    SLICE_WIDTH,
    SlicedWindow,
    running_last,
    running_sum,
)
from ledgerlake.sinks.scratch import (
    IterationState,
    materialize,
    materialize_with_metric,
)

_EDGES_PER_PART = 20_000
_EDGES_PER_TASK = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` root (the smallest node). Roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The steps never add edges and take about log n iterations, even
    on a long chain. Converges when no edge changes, at which point every component is a star.
    """
    pairs = edges.selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    ).distinct()
    state = IterationState("links")
    links, num_changed = state.advance(pairs.filter("high != low"), F.count("*"))
    while num_changed:
        links, num_changed = state.advance(
            _small_star(_large_star(links)), F.count_if("moved")
        )
    return links.selectExpr("high AS node", "low AS component")


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup(links, min_neighbours, "low").selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its smallest neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("smallest"))
    relinked = lookup(links, min_neighbours, "high").selectExpr(
        "IF(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low != smallest AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score`, `in_count` and `out_count` per `node`, counting parallel edges.

    The scores of dangling nodes are redistributed across all nodes, so scores sum to 1.
    """
    edge_counts = edges.groupBy("src", "dst").agg(F.count("*").alias("edges"))
    links, link_count = materialize_with_metric(edge_counts, "links", F.count("*"))
    degrees = (
        links.selectExpr(
            "stack(2, src, 0L, edges, dst, edges, 0L) AS (node, ins, outs)"
        )
        .groupBy("node")
        .agg(F.sum("ins").alias("in_count"), F.sum("outs").alias("out_count"))
    )
    nodes, node_count = materialize_with_metric(degrees, "nodes", F.count("*"))
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"), "in_count", "out_count")

    # A node's score is its incoming contributions plus a uniform share of the remaining
    # probability mass, so each iteration needs only one join and one aggregation.
    score = F.lit(1 / node_count)
    inflow = None
    state = IterationState("inflow")
    with cached(_build_transition_weights(links, link_count, nodes)) as weights:
        contribs = weights
        for _ in range(iterations):
            damped = damping * F.sum(F.col("share") * score)
            received = (
                contribs.groupBy("dst", "parts")
                .agg(damped)
                .toDF("node", "parts", "inflow")
            )
            inflow, total_inflow = state.advance(received, sum_or_zero("inflow"))
            score = F.coalesce("inflow", F.lit(0.0)) + (1 - total_inflow) / node_count
            salted = inflow.selectExpr(
                "node", "explode(sequence(1, parts)) AS part", "inflow"
            )
            contribs = weights.join(salted, ["node", "part"], "left")
    scored = nodes if inflow is None else nodes.join(inflow, "node", "left")
    return scored.select("node", score.alias("score"), "in_count", "out_count")


def _build_transition_weights(
    links: DataFrame, link_count: int, nodes: DataFrame
) -> DataFrame:
    """Compute the transition probability (`share`) from each `node` to `dst`.

    The result is pre-partitioned so that repeated joins only shuffle scores. Links from high-degree
    nodes are salted by `part`; `parts` is the replication factor for the destination's score.
    """
    salt_count = F.expr(f"out_count DIV {_EDGES_PER_PART} + 1 AS parts")
    src_nodes = nodes.select(F.col("node").alias("src"), "out_count", salt_count)
    weights = lookup(links, src_nodes, "src").selectExpr(
        "src AS node",
        "pmod(hash(dst), parts) + 1 AS part",
        "dst",
        "edges / out_count AS share",
    )
    dst_nodes = nodes.select(F.col("node").alias("dst"), salt_count).filter("parts > 1")
    tasks = max(
        link_count // _EDGES_PER_TASK,
        links.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        lookup(weights, dst_nodes, "dst")
        .fillna(1, ["parts"])
        .repartition(tasks, "node", "part")
        .sortWithinPartitions("node", "part")
    )


def find_earliest_arrivals(
    edges: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Find nodes reachable from `sources` (`node`) along edges with strictly increasing `time`.

    Returns the minimum `hops` and earliest `arrival` over all paths to each node. Paths are never
    enumerated: any edge usable after a later arrival is also usable after the earliest one.
    """
    edges = materialize(edges.select("src", "dst", "time"), "edges")
    traversable = lookup(edges, sources.toDF("src"), "src", "left_semi")
    frontiers = []
    for hops in range(1, max_hops + 1):
        arrivals = traversable.groupBy("dst").agg(F.min("time")).toDF("node", "arrival")
        frontier = materialize(arrivals, "frontier")
        frontiers.append(frontier.withColumn("hops", F.lit(hops)))
        outgoing = lookup(edges, frontier.toDF("src", "arrival"), "src", "inner")
        traversable = outgoing.filter("time > arrival")
    return (
        union_all(frontiers)
        .groupBy("node")
        .agg(F.min("hops").alias("hops"), F.min("arrival").alias("arrival"))
    )


def find_temporal_triangles(edges: DataFrame, max_duration: timedelta) -> DataFrame:
    """Find edges that start a three-node cycle with increasing `time` within `max_duration`.

    Returns one row per starting edge, with its `id`, `src`, `time`, number of `cycles` and earliest
    completion time (`closed_at`). Cycles are counted from running totals rather than enumerated,
    so n edges between three nodes cost O(n log n) instead of O(n^3).
    """
    edges = materialize(
        edges.filter("src != dst").select("id", "src", "dst", "time"), "edges"
    )
    # A cycle ends in the time bucket (`frame`) where it starts or in the next one. Replicating
    # each edge into the previous bucket lets buckets be searched independently.
    bucketed = edges.withColumn("frames_back", F.explode(F.lit([0, 1]))).withColumn(
        "frame", time_bucket("time", max_duration) - F.col("frames_back")
    )
    links = materialize(bucketed.select("frame", "src", "dst").distinct(), "links")
    legs = lookup(
        bucketed, _enumerate_triangle_edges(links), ["src", "dst", "frame"], "inner"
    )
    return (
        _count_cycles(legs.filter("leg > 1 OR frames_back = 0"), max_duration)
        .groupBy("id", "src", "time")
        .agg(F.sum("cycles").alias("cycles"), F.min("closed_at").alias("closed_at"))
    )


def _enumerate_triangle_edges(links: DataFrame) -> DataFrame:
    """Return one row per link and triangle `route` in each `frame`, with its position `leg` (1-3).

    Each triangle is enumerated only from its lowest-degree node. This avoids pairing up the
    neighbours of high-degree nodes and bounds the candidates at O(m * sqrt(m)) for m links.
    """
    endpoints = links.selectExpr("frame", "explode(array(src, dst)) AS node")
    degrees = endpoints.groupBy("frame", "node").count()
    ranked = links
    for side in ("src", "dst"):
        ranked = lookup(
            ranked, degrees.toDF("frame", side, f"{side}_degree"), [side, "frame"]
        )
    ranked = ranked.filter("least(src_degree, dst_degree) > 1").selectExpr(
        "frame", "src", "dst", "(src_degree, src) < (dst_degree, dst) AS climbs"
    )
    ranked = materialize(ranked, "ranked")
    outgoing = ranked.filter("climbs").selectExpr("frame", "src AS a", "dst AS b")
    incoming = ranked.filter("NOT climbs").selectExpr("frame", "src AS c", "dst AS a")
    triangles = outgoing.join(incoming, ["a", "frame"]).join(
        ranked.selectExpr("frame", "src AS b", "dst AS c"),
        ["b", "c", "frame"],
        "left_semi",
    )
    rotations = triangles.selectExpr(
        "frame", "stack(3, a, b, c, b, c, a, c, a, b) AS (a, b, c)"
    )
    return rotations.selectExpr(
        "frame",
        "array(a, b, c) AS route",
        "stack(3, 1, a, b, 2, b, c, 3, c, a) AS (leg, src, dst)",
    )


def _count_cycles(legs: DataFrame, max_duration: timedelta) -> DataFrame:
    """Count the time-ordered pairs of second and third legs that follow each first leg of a route.

    Running totals in reverse time order give the number of `seconds`, `thirds` and ordered `pairs`
    after any timestamp. They are evaluated at the first leg and at its deadline. The cycle count
    is the number of pairs after the first leg minus those that end after the deadline.
    """
    events = legs.selectExpr(
        "*", "explode(IF(leg = 1, array(false, true), array(false))) AS is_deadline"
    ).withColumn(
        "ago",
        F.expr(f"-unix_micros(time) - IF(is_deadline, {to_micros(max_duration)}, 0)"),
    )
    reverse_window = SlicedWindow(
        ["frame", "route"],
        ["ago", "leg"],
        F.floor(F.col("ago") / to_micros(SLICE_WIDTH)),
    )
    leg_counts = reverse_window.running(
        events,
        seconds=running_sum(F.expr("int(leg = 2)")),
        thirds=running_sum(F.expr("int(leg = 3)")),
        next_third=running_last(F.expr("IF(leg = 3, time, NULL)")),
    )
    pair_counts = reverse_window.running(
        leg_counts.filter("leg < 3"),
        pairs=running_sum(F.expr("IF(leg = 2, thirds, 0)")),
        closed_at=running_last(F.expr("IF(leg = 2, next_third, NULL)")),
    )
    sign = F.expr("IF(is_deadline, -1, 1)")
    late_pairs = F.sum(sign * F.col("seconds")) * F.min("thirds")
    return (
        pair_counts.filter("leg = 1")
        .groupBy("route", "id", "src", "time")
        .agg(
            (F.sum(sign * F.col("pairs")) - late_pairs).alias("cycles"),
            F.min("closed_at").alias("closed_at"),
        )
        .filter("cycles > 0")
    )
