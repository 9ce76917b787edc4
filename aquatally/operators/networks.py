"""Graph algorithms over water systems that serve the same ZIP codes or prefixes.

Self-joining systems is avoided because a single ZIP code can be served by a very large number of
them. Every step instead aggregates from systems to their ZIP codes or prefixes and back.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION, sum_or_zero
from aquatally.functions.readings import is_detection
from aquatally.operators.geography import resolve_prefix_states
from aquatally.operators.joins import join_lookup
from aquatally.workspace import cached, materialize, release_materialized

# Materialize the accumulated labels at this interval to keep the query plan small in long searches.
_HOPS_PER_MERGE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(node, neighbour)`` with its component's ``root``.

    The root is the lowest node in the component. This alternates the large-star and small-star
    steps of Kiveris et al. (2014), so the number of iterations grows with the logarithm of a
    component's size rather than with its diameter. Each step is one shuffle. A node's distinct
    neighbours are collected into one array, so nodes must have low cardinality, as ZIP codes do.
    """
    graph = _build_adjacency_lists(edges)
    while True:
        previous_graph = graph
        graph = materialize(_small_star(_large_star(_small_star(_large_star(graph)))))
        release_materialized(previous_graph)
        if graph.filter("root < node AND size(neighbours) > 1").isEmpty():
            return graph.select("node", "root")


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    symmetric_edges_sql = (
        "array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour))"
    )
    return (
        edges.filter("node <> neighbour")
        .selectExpr(f"inline({symmetric_edges_sql})")
        .groupBy("node")
        .agg(F.collect_set("neighbour").alias("neighbours"))
        .withColumn("root", F.least("node", F.array_min("neighbours")))
    )


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect a node's higher neighbours to the lowest of the node and its neighbours."""
    edges = graph.selectExpr("node", "root", "explode(neighbours) AS neighbour")
    return _build_adjacency_lists(
        edges.filter("neighbour > node").selectExpr("root AS node", "neighbour")
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect a node and its lower neighbours to the lowest of them."""
    edges = graph.selectExpr(
        "node", "root", "explode(array_append(neighbours, node)) AS neighbour"
    )
    return _build_adjacency_lists(
        edges.filter("neighbour <= node").selectExpr("root AS node", "neighbour")
    )


def find_networks(zips: DataFrame, populations: DataFrame) -> DataFrame:
    """Group systems that are connected by shared ZIP codes, directly or transitively.

    The graph's nodes are ZIP codes, and each system adds edges from its lowest ZIP to its others.
    This keeps the graph under 100,000 nodes regardless of the number of systems.
    """
    min_zip = F.min("neighbour").over(Window.partitionBy("pwsid"))
    numeric_zips = zips.select("pwsid", F.col("zip5").cast("int").alias("neighbour"))
    edges = materialize(numeric_zips.withColumn("node", min_zip))
    components = F.broadcast(connected_components(edges))
    labelled_edges = edges.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )

    systems = labelled_edges.filter("node = neighbour").select("pwsid", "root")
    network_totals = (
        systems.join(populations, "pwsid", "left")
        .groupBy("root")
        .agg(
            F.min("pwsid").alias("network_id"),
            F.count("*").alias("num_systems"),
            sum_or_zero(POPULATION).alias(POPULATION),
        )
    )
    zip_counts = labelled_edges.groupBy("root").agg(
        F.count_distinct("neighbour").alias("num_zips")
    )
    networks = F.broadcast(network_totals.join(zip_counts, "root"))
    return systems.join(networks, "root").select(
        "pwsid", "network_id", "num_systems", "num_zips", POPULATION
    )


def propagate_states(summary: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Assign each prefix the state of its nearest labelled prefixes and the distance in ``hops``.

    Two prefixes are neighbours if a sampled system serves both. The breadth-first search advances
    one hop per iteration, reading only the systems that still serve an unlabelled prefix.
    """
    system_states = materialize(summary.select("pwsid", "state").distinct())
    edges = prefixes.join(system_states.select("pwsid").distinct(), "pwsid")
    seed_labels = resolve_prefix_states(system_states, prefixes).selectExpr(
        "zip3", "prefix_state AS state"
    )
    edges = materialize(join_lookup(edges, seed_labels, ["zip3"], "left"))
    labels = edges.select(
        "zip3", "state", F.when(F.isnotnull("state"), 0).alias("hops")
    )

    system_window = Window.partitionBy("pwsid")
    for hops in count(1):
        candidates = edges.withColumn(
            "offer", F.min("state").over(system_window)
        ).filter("state IS NULL")
        new_labels = candidates.groupBy("zip3").agg(F.min("offer").alias("state"))
        edges = materialize(
            join_lookup(candidates.select("pwsid", "zip3"), new_labels, ["zip3"])
        )
        frontier = edges.dropna(subset="state").select(
            "zip3", "state", F.lit(hops).alias("hops")
        )
        if frontier.isEmpty():
            break
        labels = labels.union(frontier)
        if hops % _HOPS_PER_MERGE == 0:
            labels = materialize(labels.distinct())
    return labels.groupBy("zip3").agg(
        F.min("state").alias("state"), F.min("hops").cast("long").alias("hops")
    )


def propagate_detection_rates(
    readings: DataFrame, zips: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Estimate detection rates of unsampled systems from the systems that share their ZIP codes.

    Each iteration assigns every ZIP the mean rate of its systems, then every unsampled system the
    mean of its ZIPs. Rates of sampled systems are fixed, so they are aggregated per ZIP only once.
    Unsampled systems stay partitioned by system; the ZIP table (under 100,000 rows) is broadcast.
    """
    rates = readings.groupBy("pwsid").agg(
        F.avg(is_detection().cast("int")).alias("rate")
    )
    edges = materialize(
        zips.join(rates, "pwsid", "left").withColumn(
            "since", F.when(F.isnotnull("rate"), 0)
        )
    )
    sampled = edges.filter("rate IS NOT NULL")
    sampled_totals = materialize(
        _aggregate_rates_by_zip(_to_partial_aggregates(sampled))
    )
    system_window = Window.partitionBy("pwsid")
    estimate_columns = {
        "rate": F.avg(F.try_divide("total", "votes")).over(system_window),
        "since": F.min("since").over(system_window) + 1,
    }
    with cached(edges.filter("rate IS NULL").repartition("pwsid")) as unsampled:
        estimates, zip_totals = unsampled, sampled_totals.limit(0)
        for _ in range(num_iterations):
            previous_totals = zip_totals
            zip_totals = materialize(
                _aggregate_rates_by_zip(
                    sampled_totals.unionByName(_to_partial_aggregates(estimates))
                )
            )
            release_materialized(previous_totals)
            with_zip_totals = unsampled.select("pwsid", "zip5").join(
                F.broadcast(zip_totals), "zip5", "left"
            )
            estimates = with_zip_totals.withColumns(estimate_columns).select(
                *edges.columns
            )
    return (
        sampled.union(estimates)
        .groupBy("pwsid")
        .agg(
            F.min("since").eqNullSafe(0).alias("sampled"),
            F.min("rate").alias("detection_rate"),
            F.min("since").cast("long").alias("first_round"),
        )
    )


def _to_partial_aggregates(edges: DataFrame) -> DataFrame:
    return edges.dropna(subset="rate").selectExpr(
        "zip5", "rate AS total", "1L AS votes", "since"
    )


def _aggregate_rates_by_zip(partial_aggregates: DataFrame) -> DataFrame:
    """Return the sum and count of system rates per ZIP, and the first iteration with a rate."""
    return partial_aggregates.groupBy("zip5").agg(
        F.sum("total").alias("total"),
        F.sum("votes").alias("votes"),
        F.min("since").alias("since"),
    )
