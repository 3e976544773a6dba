"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Spark broadcasts the lookup table if its measured size is small enough. Otherwise adaptive query execution
    splits skewed partitions across tasks, but only when both sides come directly from the join's own shuffle.
    A table already aggregated by the join keys would skip that shuffle, so a null-safe condition is used to force it.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
