"""Near-duplicate detection for embeddings using a forest of random-projection trees.

Each tree cell is split by its own random hyperplane, and vectors close to the hyperplane spill into both children.
The hyperplane is derived from the cell ID, so trees are never stored or broadcast. Vectors within a leaf are
compared by exact cosine similarity. A pair that shares several leaves is counted only in the first.

The hyperplanes pass through the origin, so the probability of finding a pair depends only on its angle and the
tree depth. With the defaults, about 1 in 18 splits separates a pair at cosine 0.93. Recall for such pairs is 99.9%
at depth 8 and 90% at the maximum depth, and is higher for more similar pairs.

Neighbouring leaves form a branch, and each label's branches are hashed into task-sized buckets (``parcel``). A
vector is shuffled once per bucket, however many of its leaves the bucket contains. Buckets are processed in rounds,
each releasing its shuffle files before the next starts. Neither buckets nor rounds affect the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from riskframe.folders import materialize
from riskframe.llm.batches import concat_ranges, run_starts, splitmix64
from riskframe.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    collapse_exact_duplicates,
    replicate_to_tiles,
    get_tile_block_pairs,
    with_components,
)
from riskframe.llm.tables import Save, broadcast_if_small, saved_steps
from riskframe.operators.joins import lookup_join

_CELL_ASSIGNMENT_SCHEMA = "node BIGINT, space BIGINT, dimension INT, branch BIGINT, cell BIGINT, depth BIGINT, parent_size BIGINT"
_PASSTHROUGH_COLUMNS = ("node", "copies", "label", "dimension", "embedding")
_SLICE_VALUES = 1 << 18


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the random-projection forest.

    ``spill`` is the half-width of the overlap, in standard deviations of a projection. ``leaf_size`` is the target
    leaf size, and cells larger than ``crowded_size`` are split further. A cell that remains oversized, such as a
    dense cluster, is compared exhaustively in tiles of twice that size. ``parcel_values`` is the approximate total
    number of vector components across the leaves of a bucket.
    """

    trees: int = 8
    spill: float = 0.1
    leaf_size: int = 128
    crowded_size: int = 1024
    max_depth: int = 24
    seed: int = 0
    parcel_values: int = 1 << 23


def near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with the same label and a cosine of at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (true for one row per component, which has that id).
    Cosines use double precision. Pairs below the threshold are never linked, and identical vectors always are.

    A row is never linked if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different lengths are never linked. Repeated rows are exact duplicates, and
    null ids sort last. Other columns are ignored.
    """
    vector, label = col("embedding"), col("label")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    fingerprint = when(
        is_valid, array(xxhash64(label, vector), xxhash64(vector, label))
    ).alias("fingerprint")
    fingerprinted_df = embeddings.select(
        col("vec_id").alias("id"), fingerprint, label, vector
    )
    distinct_df = (
        fingerprinted_df.drop("id")
        .dropna(subset=["fingerprint"])
        .dropDuplicates(["fingerprint"])
    )
    space_cols = {"dimension": F.size(vector), "space": xxhash64(label, F.size(vector))}

    with saved_steps(embeddings.sparkSession, "embeddings") as save:
        rows_df = save(
            fingerprinted_df.select(
                monotonically_increasing_id().alias("row"), "id", "fingerprint"
            )
        )
        nodes_df = save(
            collapse_exact_duplicates(rows_df)
            .join(distinct_df, "fingerprint")
            .withColumns(space_cols)
        )
        bucketed_df = save(
            nodes_df.select(*_PASSTHROUGH_COLUMNS).join(
                _assign_leaf_buckets(_build_forest(nodes_df, forest, save), forest),
                "node",
            )
        )
        link_counts_df = _compare_in_rounds(bucketed_df, min_cosine, forest.trees, save)
        components_df = with_components(rows_df, nodes_df, link_counts_df, save)
        return materialize(
            components_df.withColumnRenamed("id", "vec_id").drop("row", "fingerprint"),
            "embedding-groups",
        )


def _build_forest(nodes_df: DataFrame, forest: ForestConfig, save: Save) -> DataFrame:
    """Return the leaf assignments (``cell``, ``branch``, ``size``) of each ``node``, excluding singleton leaves.

    Each pass computes cell sizes and splits oversized cells by as many levels as their size requires. A cell that
    retains over half of its parent's vectors is a dense cluster, which further hyperplanes would not separate.
    """
    size, depth = col("size"), col("depth")
    needs_split = (
        (size > forest.crowded_size)
        & (2 * size <= col("parent_size"))
        & (depth < forest.max_depth)
    )
    vectors_df = nodes_df.select("node", "embedding")

    def split_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in pc.unique(batch["dimension"]).to_pylist():
                same_dim_batch = batch.filter(pc.equal(batch["dimension"], dimension))
                rows_per_slice = max(_SLICE_VALUES // dimension, 1)
                for start in range(0, len(same_dim_batch), rows_per_slice):
                    yield _route_to_leaves(
                        same_dim_batch[start : start + rows_per_slice], forest
                    )

    root_cells = array(
        *[
            xxhash64("label", "dimension", lit(forest.seed), lit(n))
            for n in range(forest.trees)
        ]
    )
    space_sizes_df = broadcast_if_small(
        save(nodes_df.groupBy("space").agg(count("*").alias("size")))
    )
    pending_df = lookup_join(nodes_df, space_sizes_df, ["space"]).select(
        *vectors_df.columns,
        "space",
        "dimension",
        size,
        explode(root_cells).alias("cell"),
        lit(0).alias("depth")
    )
    leaf_dfs = []
    while True:
        assignments_df = save(
            pending_df.mapInArrow(split_cells, _CELL_ASSIGNMENT_SCHEMA)
        )
        sized_df = save(
            lookup_join(
                assignments_df,
                assignments_df.groupBy("cell").agg(count("*").alias("size")),
                ["cell"],
            )
        )
        leaf_dfs.append(sized_df.filter(~needs_split & (size > 1)))
        if sized_df.filter(needs_split).isEmpty():
            return reduce(DataFrame.union, leaf_dfs)
        pending_df = sized_df.filter(needs_split).join(vectors_df, "node")


def _assign_leaf_buckets(assignments_df: DataFrame, forest: ForestConfig) -> DataFrame:
    """Collect each node's ``leaves`` as a ``cell`` and its bucket (``stop``). Oversized leaves get their own bucket."""
    bucket_counts_df = assignments_df.groupBy("space").agg(
        ceil(F.sum("dimension") / forest.parcel_values).alias("parcels")
    )
    n_blocks = ceil(col("size") / forest.crowded_size)
    bucket = when(n_blocks > 1, col("cell")).otherwise(pmod("branch", "parcels"))
    leaf = struct(
        "cell", struct(bucket.alias("parcel"), n_blocks.alias("blocks")).alias("stop")
    )
    return (
        lookup_join(assignments_df, bucket_counts_df, ["space"])
        .groupBy("node")
        .agg(collect_list(leaf).alias("leaves"))
    )


def _compare_in_rounds(
    bucketed_df: DataFrame, min_cosine: float, max_rounds: int, save: Save
) -> DataFrame:
    """Count the links in all leaves. Each round shuffles about one copy of the vectors, if ``max_rounds`` allows."""
    replicated_df = replicate_to_tiles(
        bucketed_df.select("*", inline(array_distinct("leaves.stop"))), col("blocks")
    )
    in_bucket = transform("leaves", lambda leaf: leaf.stop.parcel == col("parcel"))
    members_df = replicated_df.withColumns(
        {"cells": col("leaves.cell"), "is_here": in_bucket}
    ).drop("leaves", "blocks")
    n_rounds = min(
        max(round(replicated_df.count() / max(bucketed_df.count(), 1)), 1), max_rounds
    )
    group_keys = ["label", "dimension", "parcel", "tile"]
    link_count_dfs = []
    for round_index in range(n_rounds):
        buckets = members_df.filter(
            pmod(xxhash64(*group_keys), lit(n_rounds)) == round_index
        ).groupBy(*group_keys)
        link_count_dfs.append(
            save(
                buckets.applyInArrow(
                    lambda bucket: _count_leaf_links(bucket, min_cosine),
                    LINK_COUNTS_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.union, link_count_dfs)


def _unit_vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hyperplane_normals(cells: np.ndarray, dimension: int) -> np.ndarray:
    """Generate each cell's Gaussian direction by applying the Box-Muller transform to hashes of its ID."""
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    bits = splitmix64(
        splitmix64(unique_cells)[:, None] + np.arange(dimension, dtype=np.uint64)
    )
    u1 = ((bits >> np.uint64(32)) + 0.5) / 2**32
    u2 = (bits & np.uint64(0xFFFFFFFF)) / 2**32
    return (np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2))[inverse]


def _route_to_leaves(batch: pa.RecordBatch, forest: ForestConfig) -> pa.RecordBatch:
    """Route each vector from its current cell down to the depth expected to reach the target leaf size."""
    vectors = _unit_vectors(batch)
    sizes = batch["size"].to_numpy()
    depths = batch["depth"].to_numpy()
    shrink_factor = 2 / (1 + math.erf(forest.spill / math.sqrt(2)))
    required_levels = np.ceil(
        np.log(sizes / forest.leaf_size) / math.log(shrink_factor)
    ).astype(np.int64)
    levels = np.clip(required_levels, 1, forest.max_depth - depths)
    # Limit the leaves per branch so that it fits in a bucket even if every leaf is close to crowded_size.
    leaves_per_branch = max(
        forest.parcel_values // (forest.crowded_size * vectors.shape[1]), 1
    )
    branch_levels = levels - int(math.log2(leaves_per_branch))

    row_indices = np.arange(len(batch))
    branches = cells = batch["cell"].to_numpy().view(np.uint64)
    for level in range(levels.max()):
        is_active = levels[row_indices] > level
        projections = np.einsum(
            "ij,ij->i",
            vectors[row_indices],
            _hyperplane_normals(cells, vectors.shape[1]),
        )
        left, right = is_active & (projections <= forest.spill), is_active & (
            projections > -forest.spill
        )
        parent_indices = np.concatenate(
            [np.flatnonzero(mask) for mask in (~is_active, left, right)]
        )
        cells = np.concatenate(
            [
                cells[~is_active],
                splitmix64(cells[left] ^ np.uint64(1)),
                splitmix64(~cells[right]),
            ]
        )
        row_indices = row_indices[parent_indices]
        branches = np.where(
            level < branch_levels[row_indices], cells, branches[parent_indices]
        )
    passthrough_cols = {
        name: batch[name].take(row_indices) for name in ("node", "space", "dimension")
    }
    leaf_cols = {
        "branch": branches.view(np.int64),
        "cell": cells.view(np.int64),
        "depth": (depths + levels)[row_indices],
    }
    return pa.record_batch(
        {**passthrough_cols, **leaf_cols, "parent_size": sizes[row_indices]}
    )


def _count_leaf_links(members: pa.Table, min_cosine: float) -> pa.Table:
    """Count the links in each leaf of a bucket, skipping pairs that also share a leaf with a lower cell ID."""
    vectors, (block, paired_block) = _unit_vectors(members), get_tile_block_pairs(
        members
    )
    cells = pc.list_flatten(members["cells"]).to_numpy()
    row_indices = pc.list_parent_indices(members["cells"]).to_numpy()
    offsets = np.searchsorted(row_indices, np.arange(len(members) + 1))
    bucket_entries = np.flatnonzero(pc.list_flatten(members["is_here"]).to_numpy())
    bucket_entries = bucket_entries[np.argsort(cells[bucket_entries], kind="stable")]
    nodes = members.select(["node", "copies"]).combine_chunks()

    counters = [LinkCounter(nodes[:0])]
    for leaf_entries in np.split(bucket_entries, run_starts(cells[bucket_entries])[1:]):
        leaf_rows = row_indices[leaf_entries]
        is_match = np.triu(vectors[leaf_rows] @ vectors[leaf_rows].T >= min_cosine, 1)
        if not is_match.any():
            continue
        member_entries = concat_ranges(offsets[leaf_rows], offsets[leaf_rows + 1])
        earlier_entries = member_entries[cells[member_entries] < cells[leaf_entries[0]]]
        is_match &= block[leaf_rows] == paired_block[leaf_rows, None]
        is_match &= ~_shared_cell_mask(
            np.searchsorted(leaf_rows, row_indices[earlier_entries]),
            cells[earlier_entries],
            len(leaf_rows),
        )
        if is_match.any():
            counters.append(LinkCounter(nodes.take(leaf_rows)))
            for member_index in np.flatnonzero(is_match.any(axis=1)):
                counters[-1].link(member_index, np.flatnonzero(is_match[member_index]))
    return pa.concat_tables(counter.table() for counter in counters).combine_chunks()


def _shared_cell_mask(
    member_indices: np.ndarray, cells: np.ndarray, n_members: int
) -> np.ndarray:
    """Return a mask of the member pairs that share a cell. The (member, cell) entries must be sorted by member."""
    unique_cells, cell_indices = np.unique(cells, return_inverse=True)
    member_bits = np.packbits(np.eye(n_members, dtype=bool), axis=1)
    cell_bits = np.zeros((len(unique_cells), member_bits.shape[1]), np.uint8)
    np.bitwise_or.at(
        cell_bits,
        (cell_indices, member_indices // 8),
        member_bits[member_indices, member_indices // 8],
    )
    starts = run_starts(member_indices)
    member_bits[member_indices[starts]] = np.bitwise_or.reduceat(
        cell_bits[cell_indices], starts
    )
    return np.unpackbits(member_bits, axis=1, count=n_members).view(bool)
