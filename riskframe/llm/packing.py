"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

Chunks are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. Nearly
full bins are final. Underfull bins from several partitions become the items of their parent in a merge tree and
are repacked, up to the root. Packing uses only lengths; the token ids are joined to the plan at the end.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from riskframe.folders import materialize
from riskframe.llm.batches import text_or_empty, with_batch_columns
from riskframe.llm.expressions import columns_except
from riskframe.llm.tables import STEP_SETTINGS, saved_steps
from riskframe.llm.text_encoder import TextEncoder
from riskframe.llm.vocabularies import ID_BYTES, ID_TYPE, make_worker_loader
from riskframe.session import temporary_settings

SEQUENCE_TOKENS = 2048

_SLICE_BYTES = 4 << 20
_PLACEMENT_SCHEMA = (
    "item BIGINT, bin BIGINT, offset BIGINT, partition BIGINT, open_fill BIGINT"
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id`` and split the ids into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian 32-bit integers). A null or empty text yields one chunk containing only ``eos_id``.
    Every row is processed, including those with a null or duplicate ``doc_id``; other columns are ignored.

    ``by_word`` encodes each distinct word in a batch once, which is several times faster. It produces the same ids
    only if the tokenizer splits on whitespace and discards it.
    """
    load_encoder = make_worker_loader(docs.sparkSession, tokenizer_path, TextEncoder)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    chunk_bytes = capacity * ID_BYTES

    def split_into_chunks(ids: bytes) -> list[bytes]:
        return [
            ids[start : start + chunk_bytes]
            for start in range(0, len(ids), chunk_bytes)
        ]

    def make_batch_tokenizer():
        encoder = load_encoder()
        encode = encoder.word_by_word if by_word else encoder.whole_texts
        return lambda batch: [
            [split_into_chunks(ids + eos_bytes) for ids in encode(batch)]
        ]

    texts = docs.select("doc_id", "text")
    tokenized = with_batch_columns(
        texts,
        "pieces ARRAY<BINARY>",
        make_batch_tokenizer,
        text_or_empty(),
        slice_bytes=_SLICE_BYTES,
    )
    return tokenized.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    nearly_full: float = 0.995,
    partition_items: int = 20_000,
    fan_in: int = 8,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    No sequence exceeds ``capacity``. Each task packs about ``partition_items`` items at every level of the tree:
    each of a parent's ``fan_in`` children forwards only its share of that many bins, emptiest first, and closes
    the rest. Ties in length are broken by input order, and duplicate rows are placed separately. Rows whose length
    is null, negative or above the capacity cannot be placed and get nulls. Existing columns are preserved unless
    they share a name with an output column.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    row = struct(*columns_except(pieces, ["sequence_id", "offset"])).alias("row")
    length = col("length")
    item_id = monotonically_increasing_id().alias("item")
    with temporary_settings(pieces.sparkSession, STEP_SETTINGS):
        items = materialize(pieces.select(row, length.cast("long"), item_id), "pieces")
    needs_packing = coalesce(length.between(0, capacity - 1), lit(False))
    plan = _plan_packing(
        items.filter(needs_packing).drop("row"),
        capacity,
        nearly_full,
        partition_items,
        fan_in,
    )

    packed = (
        items.filter(needs_packing)
        .join(plan.hint("merge"), "item")
        .select("row", "bin", "offset")
    )
    is_full = length == capacity
    passthrough = items.filter(~needs_packing).select(
        "row", when(is_full, col("item")), when(is_full, lit(0))
    )
    return packed.union(passthrough).select(
        "row.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.dropna(subset=["sequence_id"])
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits in. Return bin ids (each bin's first item index) and offsets."""
    bins, offsets = [], []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0  # Bit n is set while some bin has exactly n free slots.
    for item, length in enumerate(lengths):
        fit_mask = free_space_mask >> length
        if fit_mask:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _plan_packing(
    items: DataFrame,
    capacity: int,
    nearly_full: float,
    partition_items: int,
    fan_in: int,
) -> DataFrame:
    """Compute the final ``bin`` and ``offset`` of every ``item``."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = table["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        fills = np.bincount(bins, lengths, len(bins)).astype(np.int64)
        underfull = np.flatnonzero((fills > 0) & (fills < nearly_full * capacity))
        is_closed = np.ones(len(bins), bool)
        is_closed[
            underfull[np.argsort(fills[underfull], kind="stable")][
                : max(partition_items // fan_in, 1)
            ]
        ] = False
        open_fills = pa.array(fills, mask=is_closed)
        columns = [
            table["item"],
            table["item"].take(bins),
            offsets,
            table["partition"],
            open_fills,
        ]
        return pa.table(columns, ["item", "bin", "offset", "partition", "open_fill"])

    n_partitions = max(math.ceil(items.count() / partition_items), 1)
    items = items.withColumn("partition", pmod(xxhash64("item"), lit(n_partitions)))
    with saved_steps(items.sparkSession, "packing") as save:
        levels = [
            save(
                items.groupBy("partition").applyInArrow(
                    pack_partition, _PLACEMENT_SCHEMA
                )
            )
        ]
        while n_partitions > 1:
            n_partitions = math.ceil(n_partitions / fan_in)
            parent = (col("partition") % n_partitions).alias("partition")
            open_bins = (
                levels[-1]
                .select("item", col("open_fill").alias("length"), parent)
                .dropna()
            )
            levels.append(
                save(
                    open_bins.groupBy("partition").applyInArrow(
                        pack_partition, _PLACEMENT_SCHEMA
                    )
                )
            )
        return materialize(
            reduce(_compose_placements, reversed(levels)).select(
                "item", "bin", "offset"
            ),
            "packing-plan",
        )


def _compose_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Remap each lower-level item's bin and offset using the upper level's placement of that bin."""
    bin_mapping = upper.select(
        col("item").alias("bin"), col("bin").alias("into"), col("offset").alias("shift")
    )
    offset = (col("offset") + zeroifnull("shift")).alias("offset")
    return lower.join(bin_mapping, "bin", "left").select(
        "item", coalesce("into", "bin").alias("bin"), offset
    )
