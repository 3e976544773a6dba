"""Graph algorithms over users connected by shared devices.

Each step traverses from users to devices and back instead of generating user pairs, so the cost of a high-degree
device, such as a public terminal, is linear in its number of links. Each iteration is written to shared storage
to truncate lineage and tolerate executor loss.
"""

import itertools
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from riskframe.folders import materialize, new_scratch_dir, temporary_tables
from riskframe.operators.joins import lookup_join
from riskframe.sinks.files import write_table

_DISTANCE_SCHEMA = "user_id STRING, hops INT, nearest_source STRING"


def device_links(feed: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(user_id, device_id)`` pairs across all feed rows."""
    return feed.select("user_id", "device_id").dropna().distinct()


def confirmed_fraud_users(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct users that appear on any row of a transaction labelled as fraud."""
    fraud = labels.filter("is_fraud").select("transaction_id")
    fraud_rows = lookup_join(
        feed.select("transaction_id", "user_id").dropna(),
        fraud,
        ["transaction_id"],
        "left_semi",
    )
    return fraud_rows.select("user_id").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list ``(a, b)`` to a ``component``, identified by one of its nodes.

    Each node merges into the lowest-hash node among itself and its neighbours. This repeats on the contracted
    graph with a new hash seed until no edges remain. Each iteration removes a constant fraction of the nodes,
    so even a long chain takes a logarithmic number of iterations. This is randomised contraction (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    with temporary_tables(edges.sparkSession, "components") as save:
        edges, mappings = save(edges.select("a", "b")), []
        while not mappings or not edges.isEmpty():
            mapping = save(_lowest_neighbours(edges, seed=len(mappings)))
            edges = save(_contract_edges(edges, mapping))
            mappings.append(mapping)
        components = reduce(
            lambda acc, previous: relabel(previous, "component", acc),
            reversed(mappings),
        )
        return materialize(components, "components")


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs, leaving unmatched nodes unchanged."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("_merged")
    )
    return (
        lookup_join(df, mapping, [column])
        .withColumn(column, coalesce("_merged", column))
        .drop("_merged")
    )


def find_device_rings(links: DataFrame) -> DataFrame:
    """Return users connected to others by a chain of shared devices, with their ring's ID and size."""
    links = materialize(links, "device-links")
    # Anchor each device to its minimum user_id. Its other users link to the anchor, and the device is counted there.
    anchors = links.groupBy("device_id").agg(F.min("user_id").alias("b"))
    edges = lookup_join(
        links.withColumnRenamed("user_id", "a"), anchors, ["device_id"]
    ).filter(col("a") != col("b"))
    members = connected_components(edges).withColumnRenamed("node", "user_id")
    device_counts = anchors.groupBy(col("b").alias("user_id")).agg(
        count("*").alias("devices")
    )
    rings = (
        members.join(device_counts, "user_id", "left")
        .groupBy("component")
        .agg(
            F.min("user_id").alias("ring_id"),
            count("*").alias("ring_users"),
            F.sum("devices").alias("ring_devices"),
        )
    )
    return lookup_join(members, rings, ["component"]).drop("component")


def shortest_hops_from(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable user's nearest source and distance in ``hops``, breaking ties by lowest source ID.

    Runs a breadth-first search, one iteration per hop, until the frontier is empty. After 4, 8, 16, ... hops,
    links of users visited in earlier levels are pruned so that iterations along a long chain read less data.
    """
    spark = links.sparkSession
    scratch_dir = new_scratch_dir(spark, "hops")
    read_visited = partial(
        spark.read.schema(_DISTANCE_SCHEMA).parquet, f"{scratch_dir}/*"
    )
    initial_frontier = sources.select(
        "user_id", lit(0).alias("hops"), col("user_id").alias("nearest_source")
    )
    with temporary_tables(spark, "search") as save:
        previous = frontier = write_table(initial_frontier, f"{scratch_dir}/0")
        shared = save(_with_shared_flag(links).filter("is_shared").drop("is_shared"))
        for hops in itertools.count(1):
            # The graph is undirected, so any visited neighbour must be in one of the last two levels.
            unvisited = _neighbours(frontier, shared).join(
                frontier.unionByName(previous), "user_id", "left_anti"
            )
            previous, frontier = frontier, write_table(
                unvisited.withColumn("hops", lit(hops)), f"{scratch_dir}/{hops}"
            )
            if frontier.isEmpty():
                return read_visited()
            if hops >= 4 and hops.bit_count() == 1:
                shared = save(
                    lookup_join(
                        shared,
                        read_visited().filter(col("hops") < hops),
                        ["user_id"],
                        "left_anti",
                    )
                )


def propagate_risk(
    confirmed: DataFrame, links: DataFrame, steps: int = 10, prior_weight: float = 0.5
) -> DataFrame:
    """Propagate risk from confirmed fraud users (prior of 1) to the other linked users (prior of 0).

    Each step sets a device's risk to the mean of its users. A user's risk then becomes the mean of their devices,
    blended with their prior, which is weighted by ``prior_weight``. Users with no shared device keep their prior
    and are excluded from the iterations.
    """
    prior = col("confirmed").cast("double")
    weight = col("devices")
    blended_risk = prior_weight * prior + (1 - prior_weight) * F.sum(
        weight * col("risk")
    ) / F.sum(weight)
    with temporary_tables(links.sparkSession, "propagation") as save:
        labelled_links = lookup_join(
            _hub_links(links), confirmed.withColumn("confirmed", lit(True)), ["user_id"]
        )
        hubs = save(labelled_links.fillna({"confirmed": False}))
        connected = hubs.filter("is_shared").select("user_id").distinct()
        subgraph = save(lookup_join(hubs, connected, ["user_id"], "left_semi"))

        user_risks = subgraph.select(
            "user_id", "confirmed", prior.alias("risk")
        ).distinct()
        for _ in range(steps):
            links_with_user_risk = lookup_join(
                subgraph, user_risks.drop("confirmed"), ["user_id"]
            )
            hub_risks = links_with_user_risk.groupBy("is_shared", "hub").agg(
                avg("risk").alias("risk")
            )
            links_with_hub_risk = lookup_join(subgraph, hub_risks, ["is_shared", "hub"])
            user_risks = save(
                links_with_hub_risk.groupBy("user_id", "confirmed").agg(
                    blended_risk.alias("risk")
                )
            )

        isolated = lookup_join(hubs, connected, ["user_id"], "left_anti").select(
            "user_id", "confirmed", prior.alias("risk")
        )
        return materialize(user_risks.unionByName(isolated), "propagated-risk")


def _neighbours(frontier: DataFrame, links: DataFrame) -> DataFrame:
    nearest_source = F.min("nearest_source").alias("nearest_source")
    devices = (
        lookup_join(links, frontier, ["user_id"], "inner")
        .groupBy("device_id")
        .agg(nearest_source)
    )
    return (
        lookup_join(links, devices, ["device_id"], "inner")
        .groupBy("user_id")
        .agg(nearest_source)
    )


def _hub_links(links: DataFrame) -> DataFrame:
    """Build user-hub links, collapsing a user's unshared devices into one hub since all have that user's risk."""
    hub = when(col("is_shared"), col("device_id")).otherwise(col("user_id"))
    return (
        _with_shared_flag(links)
        .groupBy("user_id", "is_shared", hub.alias("hub"))
        .agg(count("*").alias("devices"))
    )


def _with_shared_flag(links: DataFrame) -> DataFrame:
    shared_devices = (
        links.groupBy("device_id")
        .agg((count("*") > 1).alias("is_shared"))
        .filter("is_shared")
    )
    return lookup_join(links, shared_devices, ["device_id"]).fillna(
        {"is_shared": False}
    )


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    node_hash = xxhash64(lit(seed), "node")
    other_hash = xxhash64(lit(seed), "other")
    representative = when(node_hash <= F.min(other_hash), col("node")).otherwise(
        min_by("other", other_hash)
    )
    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    return symmetric_edges.groupBy("node").agg(representative.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    cross_edges = relabel(relabel(edges, "a", mapping), "b", mapping).filter(
        col("a") != col("b")
    )
    return cross_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
