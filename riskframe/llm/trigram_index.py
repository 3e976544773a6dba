"""An inverted index from trigrams to documents, built and searched using only native Spark expressions.

Posting lists are sharded by document id range, so a very common trigram never produces one oversized list.
Boolean queries are evaluated per shard.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    try_element_at,
)

from riskframe.llm.trigram_queries import AllOf, Query, trigrams_of

SHARD_BITS = 8


def build_index(
    docs_df: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Index the full lowercased texts as rows of ``trigram``, ``shard`` and sorted ``postings``.

    Pass ``trigrams`` to build a partial index for specific queries. The full index supports any later rule.
    Null texts and texts under three characters produce no trigrams; rows with a null ``doc_id`` produce no postings.
    """
    pattern = "..." if trigrams is None else _build_trie_pattern(sorted(trigrams))
    doc_trigrams = array_distinct(
        regexp_extract_all(lower("text"), lit(f"(?s)(?=({pattern}))"), 1)
    )
    return (
        docs_df.select(
            col("doc_id").cast("long"), explode(doc_trigrams).alias("trigram")
        )
        .groupBy("trigram", shiftright("doc_id", SHARD_BITS).alias("shard"))
        .agg(sort_array(collect_set("doc_id")).alias("postings"))
    )


def search(index_df: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the ``doc_id`` of each document that matches any query, with the ``names`` of the matching queries."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    shards_df = (
        index_df.filter(col("trigram").isin(query_trigrams))
        .groupBy("shard")
        .agg(
            map_from_entries(collect_list(struct("trigram", "postings"))).alias("lists")
        )
    )
    matches = [
        struct(lit(name).alias("name"), _postings(query).alias("found"))
        for name, query in queries.items()
    ]
    return (
        shards_df.select(inline(array(*matches)))
        .select("name", explode("found").alias("doc_id"))
        .groupBy("doc_id")
        .agg(collect_list("name").alias("names"))
    )


def _postings(query: Query) -> Column:
    if isinstance(query, str):
        return coalesce(
            try_element_at("lists", lit(query)), array().cast("array<bigint>")
        )
    return reduce(
        array_intersect if isinstance(query, AllOf) else array_union,
        map(_postings, query.terms),
    )


def _build_trie_pattern(words: list[str]) -> str:
    """Build a regex matching sorted, equal-length words, factoring out common prefixes to limit backtracking."""
    if not words:
        return "(?!)"
    if not words[0]:
        return ""
    branches = [
        f"\\x{{{ord(first_char):x}}}{_build_trie_pattern([word[1:] for word in group])}"
        for first_char, group in groupby(words, key=lambda word: word[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
