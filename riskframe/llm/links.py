"""Build connected components of near duplicates from task-local comparisons, without shuffling pairs.

Exact duplicates are collapsed into one ``node``. Nodes are compared within cells, and a cell that is too large for
one task is split into tiles. Each task emits only per-node link counts and a spanning forest of its links; the
forests are then merged across the cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from riskframe.llm.tables import Save
from riskframe.operators.joins import lookup_join

LINK_COUNTS_SCHEMA = "node BIGINT, n_links BIGINT, root BIGINT"


class LinkCounter:
    """Tracks link counts and component roots for one tile's members, given their ``node`` and ``copies`` columns."""

    def __init__(self, members: pa.Table):
        self.nodes = members["node"].to_numpy()
        self.copies = members["copies"].to_numpy()
        self.n_links = np.zeros(len(self.nodes), np.int64)
        self.roots = self.nodes.copy()

    def link(self, member_index: int, match_indices: np.ndarray) -> None:
        """Record links between a member and its matches. Each pair must be recorded at most once."""
        self.n_links[member_index] += self.copies[match_indices].sum()
        self.n_links[match_indices] += self.copies[member_index]
        roots_to_merge = np.append(self.roots[match_indices], self.roots[member_index])
        min_root = roots_to_merge.min()
        self.roots[np.isin(self.roots, roots_to_merge[roots_to_merge != min_root])] = (
            min_root
        )

    def table(self) -> pa.Table:
        """Return the members with at least one link as a ``LINK_COUNTS_SCHEMA`` table."""
        return pa.table(
            {"node": self.nodes, "n_links": self.n_links, "root": self.roots}
        ).filter(self.n_links > 0)


def collapse_exact_duplicates(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per non-null ``fingerprint``. The input needs an ``id`` and a unique ``row`` number.

    ``node`` is the number of the row with the smallest id (``first_id``), and ``copies`` is the row count.
    The passthrough columns must be identical across duplicates.
    """
    return (
        df.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            _first_by_id("row", "id").alias("node"),
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
            *[any_value(name).alias(name) for name in passthrough_cols],
        )
    )


def replicate_to_tiles(members_df: DataFrame, n_blocks: Column) -> DataFrame:
    """Hash a cell's members into ``n_blocks`` blocks and replicate each to every ``tile`` (block pair) with its block.

    Each pair is compared in exactly one tile, provided tiles only compare the blocks from ``get_tile_block_pairs``.
    """
    blocked_df = members_df.withColumn("block", pmod(xxhash64("node"), n_blocks))
    replicated_df = blocked_df.withColumn(
        "other", explode(sequence(lit(0), n_blocks - 1))
    )
    return replicated_df.withColumn(
        "tile", least("block", "other") * n_blocks + greatest("block", "other")
    )


def get_tile_block_pairs(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's block and the block it is compared against in this tile."""
    return members["block"].to_numpy(), members["other"].to_numpy()


def with_components(
    df: DataFrame, nodes_df: DataFrame, link_counts_df: DataFrame, save: Save
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` (true once per component) to the source rows of ``nodes_df``."""
    roots_df = find_component_roots(link_counts_df.select("node", "root"), save)
    linked_df = save(
        link_counts_df.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(nodes_df.select("node", "first_id"), "node")
        .join(roots_df, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    components_df = linked_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        _first_by_id("node", "first_id").alias("keeper"),
    )
    node_components_df = lookup_join(
        linked_df.drop("first_id"), components_df, ["root"]
    )
    enriched_df = nodes_df.select("fingerprint", "node", "first_id", "copies").join(
        node_components_df, "node", "left"
    )
    duplicates_df = enriched_df.filter((col("copies") > 1) | col("root").isNotNull())
    return lookup_join(df, duplicates_df, ["fingerprint"]).select(
        *df.columns,
        (coalesce(col("copies") - 1, lit(0)) + coalesce("n_links", lit(0))).alias(
            "n_links"
        ),
        coalesce("component_id", "first_id", "id").alias("component_id"),
        (col("row") == coalesce("keeper", "node", "row")).alias("kept"),
    )


def find_component_roots(edges_df: DataFrame, save: Save) -> DataFrame:
    """Rewire edges from a ``node`` to a smaller ``root`` until each points to the smallest node in its component.

    Uses the alternating small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Inputs that are already close to a star forest converge in one or two iterations.
    """
    node = col("node")
    root = col("root")
    min_root = col("lowest")

    def get_min_roots(df: DataFrame, join_key: str) -> DataFrame:
        return df.groupBy(node.alias(join_key)).agg(F.min(root).alias("lowest"))

    edges_df = save(edges_df.filter(node != root).distinct())
    while not _is_star_forest(edges_df):
        small_star_df = lookup_join(
            edges_df, get_min_roots(edges_df, "node"), ["node"], "inner"
        ).select(
            when(root == min_root, node).otherwise(root).alias("node"),
            min_root.alias("root"),
        )
        large_star_df = lookup_join(
            small_star_df, get_min_roots(small_star_df, "root"), ["root"]
        )
        edges_df = save(
            large_star_df.select(
                node, coalesce(min_root, root).alias("root")
            ).distinct()
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("end", "points")
    )
    return (
        endpoints_df.groupBy("end")
        .agg((F.max("points") & (count("*") > 1)).alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _first_by_id(value_column: str, id_column: str) -> Column:
    return min_by(value_column, struct(isnull(id_column), id_column, value_column))
