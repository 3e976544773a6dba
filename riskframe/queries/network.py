"""Graph queries over users linked by shared devices and merchants."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import graph
from riskframe.operators.communities import find_communities
from riskframe.sources.tables import read_table, read_tables


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings (connected components) of users linked by shared devices."""
    return graph.find_device_rings(
        graph.device_links(read_table(spark, data_dir, "card_transactions"))
    )


def hops_to_confirmed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop count, via shared devices, to the nearest user with confirmed fraud."""
    feed, labels = read_tables(spark, data_dir, "card_transactions", "fraud_labels")
    return graph.shortest_hops_from(
        graph.confirmed_fraud_users(feed, labels), graph.device_links(feed)
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Propagate risk from users with confirmed fraud through the shared-device graph."""
    feed, labels = read_tables(spark, data_dir, "card_transactions", "fraud_labels")
    return graph.propagate_risk(
        graph.confirmed_fraud_users(feed, labels), graph.device_links(feed), **options
    )


def collusion_communities(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect densely connected communities of users, devices and merchants for investigation."""
    return find_communities(read_table(spark, data_dir, "card_transactions"), **options)
