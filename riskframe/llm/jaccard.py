"""An exact similarity join of documents on their sets of word shingles.

1. Shingles are hashed to 64-bit tokens and ordered globally. Tokens in a fixed fraction of the hash range are
   counted across the corpus and sort first, by ascending document frequency; the rest follow by hash. Any order
   gives the same links. This one fills each set's prefix with tokens unique to that set, which prunes most
   documents from all later steps, at a fraction of the shuffle cost of counting every token.
2. The prefix tokens form an inverted index, with one posting list per token and set-size band. Each list is
   assigned to the cell of its most central member. The many lists of a near-duplicate group therefore share a
   few cells, and a set is shuffled once per cell rather than once per token or candidate pair.
3. Each cell, split into tiles if it is large, runs ``skipping_join``. The ``links`` module counts the resulting
   links and merges them into connected components.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskframe.folders import materialize
from riskframe.llm.batches import (
    run_starts,
    split_words,
    text_or_empty,
    window_hashes,
    with_batch_columns,
)
from riskframe.llm.links import (
    LINK_COUNTS_SCHEMA,
    collapse_exact_duplicates,
    replicate_to_tiles,
    with_components,
)
from riskframe.llm.skipping_join import JaccardThreshold, join_tile
from riskframe.llm.tables import Save, broadcast_if_small, saved_steps
from riskframe.operators.joins import lookup_join


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle of all its words.
    """
    vocabulary, word_ids, text_indices = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[word_ids]
    shingle_hashes = window_hashes(word_hashes, width)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    token_sets = []
    for start, end in zip(offsets, offsets[1:]):
        is_short = end - start < width
        shingles = (
            window_hashes(word_hashes[start:end], end - start)
            if is_short
            else shingle_hashes[start : end - width + 1]
        )
        tokens = np.sort(shingles.view(np.int64))
        token_sets.append(tokens[run_starts(tokens)])
    return token_sets


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_sets: int = 2048,
    block_tokens: int = 500_000,
) -> DataFrame:
    """Link the documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``n_links`` (number of directly linked
    rows), ``component_id`` (the smallest id in the connected component) and ``kept`` (true for one row per
    component, which has that id). A task holds at most two blocks of about ``block_sets`` sets and
    ``block_tokens`` tokens; neither setting affects the result.

    A text that is null or has no words has no shingles and is never linked. Repeated rows are exact duplicates.
    Rows with the same id but different texts are separate documents, and null ids sort last.
    Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    threshold = JaccardThreshold(percent)
    texts = docs.select(col("doc_id").alias("id"), "text")
    with saved_steps(docs.sparkSession, "jaccard") as save:
        profiles_df = save(_build_profiles(texts, width, threshold))
        nodes_df = save(
            collapse_exact_duplicates(
                profiles_df, "size", "prefix_length", "n_ranked", "unranked"
            )
        )
        prefixes_df = save(_build_prefixes(profiles_df, nodes_df, save))
        members_df = save(_assign_cells(prefixes_df, threshold))

        clamped_size = least(
            greatest("size", lit(block_tokens // block_sets)), lit(block_tokens)
        )
        block_counts_df = members_df.groupBy("cell").agg(
            ceil(F.sum(clamped_size) / block_tokens).alias("blocks")
        )
        assignments_df = save(
            lookup_join(members_df, block_counts_df, ["cell"]).join(
                prefixes_df.drop("size"), "node"
            )
        )
        tiles = replicate_to_tiles(
            _with_tokens(assignments_df, texts, width, save), col("blocks")
        ).groupBy("cell", "tile")
        link_counts_df = save(
            tiles.applyInArrow(
                lambda tile: join_tile(tile, threshold), LINK_COUNTS_SCHEMA
            )
        )

        components_df = with_components(
            profiles_df.select("row", "id", "fingerprint", "text_hash", "size"),
            nodes_df,
            link_counts_df,
            save,
        )
        renamed_df = components_df.withColumnsRenamed(
            {"id": "doc_id", "size": "n_shingles"}
        )
        return materialize(renamed_df.drop("row", "fingerprint"), "jaccard-groups")


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to the kept row of each ``jaccard_join`` component, preserving all columns."""
    join_keys = ["doc_id", "text_hash"]
    linked_df = components.filter(col("n_links") > 0)
    keep_flags_df = linked_df.groupBy(*join_keys).agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")
    )
    duplicate_keys_df = materialize(
        keep_flags_df.filter(~col("all_stay")), "near-duplicates"
    )
    keyed_df = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    unmatched_df = lookup_join(
        keyed_df,
        broadcast_if_small(duplicate_keys_df),
        join_keys,
        "left_anti",
        match_nulls=True,
    )
    # A join cannot distinguish rows with the same id and text, so keep an arbitrary one.
    repeated_df = lookup_join(
        keyed_df,
        broadcast_if_small(duplicate_keys_df.filter("one_stays")),
        join_keys,
        "left_semi",
        match_nulls=True,
    )
    deduplicated_df = repeated_df.groupBy(*join_keys).agg(any_value("row").alias("row"))
    return unmatched_df.select("row.*").union(deduplicated_df.select("row.*"))


def _fingerprint(tokens: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(tokens) if len(tokens) else None


def _profile_batch(
    texts: pa.Array, width: int, threshold: JaccardThreshold
) -> list[tuple]:
    # Rank an extra 10% of the hash range beyond what a prefix needs, so there are rare tokens to choose from.
    max_ranked_hash = -(1 << 63) + (min(110 - threshold.percent, 100) << 64) // 100 - 1
    rows = []
    for tokens in shingle_sets(texts, width):
        n_ranked = np.searchsorted(tokens, max_ranked_hash, "right")
        prefix_length = threshold.prefix_length(len(tokens))
        rows.append(
            (
                len(tokens),
                _fingerprint(tokens),
                prefix_length,
                n_ranked,
                tokens[:n_ranked],
                tokens[n_ranked:prefix_length],
            )
        )
    return list(zip(*rows))


def _build_profiles(
    texts: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each row's ``ranked`` tokens and the ``unranked`` tokens needed to complete its prefix."""
    schema = """size BIGINT, fingerprint BINARY, prefix_length BIGINT,
        n_ranked BIGINT, ranked ARRAY<BIGINT>, unranked ARRAY<BIGINT>"""
    profile_fn = partial(_profile_batch, width=width, threshold=threshold)
    profiles_df = with_batch_columns(texts, schema, lambda: profile_fn, text_or_empty())
    return profiles_df.withColumns(
        {"row": monotonically_increasing_id(), "text_hash": xxhash64("text")}
    ).drop("text")


def _build_prefixes(
    profiles_df: DataFrame, nodes_df: DataFrame, save: Save
) -> DataFrame:
    """Build each node's globally ordered ``prefix`` without its ``n_private`` unique tokens, dropping empty prefixes."""
    postings_df = profiles_df.select(
        col("row").alias("node"), explode("ranked").alias("token")
    )
    doc_freqs_df = save(
        postings_df.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    tokens_by_frequency = sort_array(collect_list(struct("holders", "token"))).token
    shared_df = (
        lookup_join(postings_df, doc_freqs_df, ["token"], "inner")
        .groupBy("node")
        .agg(tokens_by_frequency.alias("shared"))
    )
    shared_tokens = coalesce("shared", array())
    remaining_length = (col("prefix_length") - col("n_private")).cast("int")
    return (
        nodes_df.join(shared_df, "node", "left")
        .withColumn("n_private", col("n_ranked") - F.size(shared_tokens))
        .filter(remaining_length > 0)
        .withColumn(
            "prefix", F.slice(concat(shared_tokens, "unranked"), 1, remaining_length)
        )
        .select(
            "node", "fingerprint", "first_id", "copies", "size", "n_private", "prefix"
        )
    )


def _assign_cells(prefixes_df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Assign nodes to cells. ``owned`` holds the node's prefix positions indexed in that cell's posting lists.

    A pair is compared in the size band of its smaller set. Each set is therefore indexed in its own band and probes
    the bands of all smaller sizes that the token's position allows. The bounds match ``JaccardThreshold``.
    """

    def get_size_band(size: Column) -> Column:
        return floor(log(size) / math.log(max(100 / threshold.percent, 1.05)))

    size, percent = col("size"), threshold.percent
    min_size = ceil(size * percent / 100)
    max_size = (
        floor((size - col("n_private") - col("place")) * (100 + percent) / percent)
        - size
    )
    postings_df = (
        prefixes_df.select(
            "node", "size", "n_private", posexplode("prefix").alias("place", "token")
        )
        .withColumn(
            "band",
            explode(
                sequence(get_size_band(min_size), get_size_band(least(size, max_size)))
            ),
        )
        .withColumn(
            "indexed", (max_size >= size) & (col("band") == get_size_band(size))
        )
    )
    posting_lists_df = postings_df.groupBy("token", "band").agg(
        min_by("node", struct("n_private", "node")).alias("cell"),
        ((count("*") > 1) & F.max("indexed")).alias("can_pair"),
    )
    return (
        lookup_join(
            postings_df, posting_lists_df.filter("can_pair"), ["token", "band"], "inner"
        )
        .groupBy("cell", "node", "size")
        .agg(collect_list(when(col("indexed"), col("place"))).alias("owned"))
    )


def _with_tokens(
    assignments_df: DataFrame, texts: DataFrame, width: int, save: Save
) -> DataFrame:
    """Add the full token sets. Recomputing them for the few candidates is cheaper than storing them for all texts."""

    def serialize_shingles(batch: pa.Array) -> tuple[list, list]:
        token_sets = shingle_sets(batch, width)
        return [_fingerprint(tokens) for tokens in token_sets], [
            tokens.tobytes() for tokens in token_sets
        ]

    candidate_ids_df = broadcast_if_small(
        save(assignments_df.select(col("first_id").alias("id")).distinct())
    )
    candidates_df = lookup_join(
        texts, candidate_ids_df, ["id"], "left_semi", match_nulls=True
    )
    token_sets_df = with_batch_columns(
        candidates_df,
        "fingerprint BINARY, tokens BINARY",
        lambda: serialize_shingles,
        text_or_empty(),
    )
    distinct_df = token_sets_df.groupBy("fingerprint").agg(
        any_value("tokens").alias("tokens")
    )
    return assignments_df.join(distinct_df, "fingerprint").drop(
        "fingerprint", "first_id"
    )
