"""Incremental tables that persist across runs and micro-batches."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull
from pyspark.sql.types import StructType

from riskframe.folders import glob
from riskframe.operators.joins import lookup_join
from riskframe.operators.keyed import latest_per_key, sort_key
from riskframe.sinks.files import write_table
from riskframe.sources.tables import empty_table

_SUCCESS_MARKER_PATTERN = re.compile(r"/first_load=(\d+)/last_load=(\d+)/_SUCCESS$")
_COMPACTION_INTERVAL = 16
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}


class _LoadRange(NamedTuple):
    """The inclusive range of load IDs stored in one directory."""

    first: int
    last: int


@dataclass
class StoredTable:
    """A single-writer table stored as one Parquet directory per numbered load.

    Plain Parquet cannot be updated in place, and overwriting a directory loses data if the job fails
    mid-write. Each write therefore goes to its own directory, which is committed by Spark's ``_SUCCESS`` marker.
    With ``keys``, a load's rows supersede all earlier rows with the same key. With ``sorted_by``, files are
    sorted by that column and use small pages, so predicate pushdown on it skips nearly all non-matching rows.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sorted_by: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._finished())

    def read(
        self,
        where: Column | None = None,
        before: int | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding load ID ``before``.

        ``where`` is a row predicate, and ``matching`` is a DataFrame of column values to semi-join against.
        Only ``where`` is pushed down to Parquet. Both filters apply before the loads are merged, so on a keyed
        table they must match a key's newer rows whenever they match an older one.
        """
        return self._combine(self._current(before), where, matching)

    def append(self, df: DataFrame, load_id: int | None = None) -> DataFrame:
        """Write only ``df`` as the next load and return the written rows.

        Streaming jobs pass their micro-batch ID as ``load_id``, so a replay overwrites the previous attempt.
        """
        load_id = self._next_number() if load_id is None else load_id
        self._compact_before(load_id)
        return self._write(df, _LoadRange(load_id, load_id))

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, which may derive from this table, and return the written rows."""
        return self._write(df, _LoadRange(0, self._next_number()))

    def create_if_absent(self, seed_df: DataFrame | None = None) -> DataFrame:
        """Initialize the table from ``seed_df`` if it does not exist, and return its rows."""
        return (
            self.read() if seed_df is None or self.exists() else self.replace(seed_df)
        )

    def upsert_newest(self, df: DataFrame, version_columns: Sequence[str]) -> None:
        """Upsert the latest row per key by ``version_columns``, unless the stored version is equal or higher.

        Versions may arrive in any order. Only files containing a version at or above the minimum incoming
        version are read.
        """
        latest_df = latest_per_key(
            df.select(*self.schema.names), self.keys, version_columns
        )
        if self.exists():
            (min_version,) = df.agg(F.min(version_columns[0])).first()
            existing_df = self.read(col(version_columns[0]) >= min_version)
            stored_versions_df = existing_df.select(
                *self.keys, sort_key(version_columns).alias("_stored")
            )
            is_newer = isnull("_stored") | (sort_key(version_columns) > col("_stored"))
            latest_df = latest_df.join(
                stored_versions_df, list(self.keys), "left"
            ).filter(is_newer)
        self.append(latest_df)

    def current_rows_sql(self, loads_table: str) -> str:
        """Build the SQL query for the current snapshot, given a catalog table over all load directories."""
        load_filter = " OR ".join(
            f"first_load = {first} AND last_load = {last}"
            for first, last in self._current()
        )
        loads_sql = f"(SELECT * FROM {loads_table} WHERE {load_filter or 'false'})"
        key_match = "".join(
            f" AND later.`{key}` <=> stored.`{key}`" for key in self.keys
        )
        keys = ", ".join(f"`{key}`" for key in self.keys)
        latest_sql = f"(SELECT {keys}, max(last_load) AS last_load FROM {loads_sql} GROUP BY {keys})"
        anti_join = (
            f"ANTI JOIN {latest_sql} later ON later.last_load > stored.last_load{key_match}"
            if self.keys
            else ""
        )
        return f"SELECT {', '.join(f'`{name}`' for name in self.schema.names)} FROM {loads_sql} stored {anti_join}"

    def superseded_folders(self) -> list[str]:
        """List the directories no longer in the current snapshot. Expiring them is left to the table's owner."""
        return [
            self._folder(load_range)
            for load_range in sorted(self._finished().difference(self._current()))
        ]

    def _combine(
        self,
        load_ranges: Sequence[_LoadRange],
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        if not load_ranges:
            return empty_table(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, load_ranges))
        )
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = lookup_join(df, matching.distinct(), matching.columns, "left_semi")
        if self.keys and len(load_ranges) > 1:
            load_id = col("last_load")
            latest_df = (
                df.filter(load_id > min(load_ranges).last)
                .groupBy(*self.keys)
                .agg(F.max(load_id).alias("_newest"))
            )
            df = lookup_join(df, latest_df, self.keys, match_nulls=True).filter(
                load_id == coalesce("_newest", load_id)
            )
        return df.select(*self.schema.names)

    def _compact_before(self, load_id: int) -> None:
        """Run tiered compaction to keep reads fast: merge every 16 loads, then every 16 of those, and so on."""
        tier_size = 1
        while load_id and load_id % (tier_size * _COMPACTION_INTERVAL) == 0:
            tier_size *= _COMPACTION_INTERVAL
        load_ranges = (
            [r for r in self._current(load_id) if r.first >= load_id - tier_size]
            if tier_size > 1
            else []
        )
        if len(load_ranges) > 1:
            df = self._combine(load_ranges)
            self._write(
                df.sort(self.sorted_by) if self.sorted_by else df,
                _LoadRange(min(load_ranges).first, load_id - 1),
            )

    def _write(self, df: DataFrame, load_range: _LoadRange) -> DataFrame:
        load_dir = self._folder(load_range)
        df = df.select(*self.schema.names).to(self.schema)
        options = {}
        if self.sorted_by:
            df = df.sortWithinPartitions(self.sorted_by)
            options = _SMALL_PAGE_OPTIONS
        written_df = write_table(df, load_dir, self.partition_by, **options)
        if not glob(self.spark, f"{load_dir}/_SUCCESS"):
            raise RuntimeError(
                "Stored tables need mapreduce.fileoutputcommitter.marksuccessfuljobs=true"
            )
        return written_df

    def _folder(self, load_range: _LoadRange) -> str:
        return f"{self.path}/first_load={load_range.first}/last_load={load_range.last}"

    def _finished(self) -> set[_LoadRange]:
        markers = map(
            _SUCCESS_MARKER_PATTERN.search,
            glob(self.spark, f"{self.path}/first_load=*/last_load=*/_SUCCESS"),
        )
        return {
            _LoadRange(int(marker[1]), int(marker[2])) for marker in markers if marker
        }

    def _next_number(self) -> int:
        return max((load_range.last + 1 for load_range in self._finished()), default=0)

    def _current(self, before: int | None = None) -> list[_LoadRange]:
        """Return the fewest committed load ranges that cover all load IDs below ``before``."""
        active_ranges = []
        for load_range in sorted(self._finished(), key=lambda r: (-r.last, r.first)):
            if before is None or load_range.last < before:
                active_ranges.append(load_range)
                before = load_range.first
        return active_ranges
