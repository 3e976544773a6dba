"""Ingest CSV files from a landing directory.

Spark's file stream ignores previously seen paths and emits nothing for empty files, but producers reuse file
names and do send empty files. Files are therefore ingested in numbered batches. Each batch claims its files by
copying them into a table that the jobs stream from, and finally moves them to its own archive subdirectory.
Only an unfinished batch is ever resumed; any file in the landing directory after that is a new arrival.

Executors list, read and move the files using Arrow's file systems.
"""

import re
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_micros

from riskframe.folders import glob, locate
from riskframe.functions.times import to_utc_ntz
from riskframe.schemas import TABLES
from riskframe.sinks.files import write_table
from riskframe.sources.tables import stream_parquet

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = "file_name STRING, size BIGINT, modified_nanos BIGINT"
_CLAIM_SCHEMA = f"{_LISTING_SCHEMA}, file_id BIGINT"
_FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class WatchedFolder:
    """A source that watches ``folder``, records files in ``arrivals`` and moves processed files to ``archive``.

    Producers should write under a name that starts with ``.`` or ``_``, or does not end in ``.csv``, and
    rename the file once it is complete. ``archive`` must be on the same file system as ``folder``.
    """

    spark: SparkSession
    folder: str
    arrivals: str
    archive: str
    files_per_pass: int = 100_000

    def listing(self) -> DataFrame:
        """Return a lazy listing of the landing directory that is re-evaluated on every action."""
        return self.spark.range(1, numPartitions=1).mapInArrow(
            partial(_list_files, self._made(self.folder)), _LISTING_SCHEMA
        )

    def has_work(self) -> bool:
        """Return whether there is an unfinished batch or a pending file."""
        return self._is_claimed(self._current_pass()) or not self.listing().isEmpty()

    def wait_for_work(self, poll_seconds: float, timeout_seconds: float) -> None:
        """Poll until there is work; raise ``TimeoutError`` if there is none after ``timeout_seconds``."""
        deadline = time.monotonic() + timeout_seconds
        while not self.has_work():
            remaining = deadline - time.monotonic()
            if remaining <= 0:
                raise TimeoutError(
                    f"No file arrived in {self.folder} within {timeout_seconds} seconds"
                )
            time.sleep(min(poll_seconds, remaining))

    def claim(self) -> int:
        """Resume an unfinished batch or copy the oldest pending files to ``arrivals``, and return the batch ID."""
        batch_id = self._current_pass()
        sort_columns = ["modified_nanos", "file_name"]
        if not self._is_claimed(batch_id):
            batch_df = self.listing().orderBy(*sort_columns).limit(self.files_per_pass)
            row_number = F.row_number().over(Window.orderBy(*sort_columns)).cast("long")
            numbered_df = batch_df.withColumn("file_id", (batch_id << 32) + row_number)
            repartitioned_df = numbered_df.repartition(
                self.spark.sparkContext.defaultParallelism
            )
            contents_df = repartitioned_df.mapInArrow(
                partial(_read_files, self._made(self.folder)),
                f"{_CLAIM_SCHEMA}, csv_text STRING",
            )
            arrived_at = to_utc_ntz(timestamp_micros(expr("modified_nanos DIV 1000")))
            write_table(
                contents_df.withColumn("arrived_at", arrived_at),
                f"{self.arrivals}/{batch_id}",
            )
        return batch_id

    def stream(self) -> DataFrame:
        """Read the claimed files as a stream."""
        return stream_parquet(self.spark, f"{self.arrivals}/*", TABLES["landing_files"])

    def finish(self, batch_id: int) -> None:
        """Archive a batch's files and mark it finished. Files replaced since they were claimed are left in place."""
        archive_dir = f"{self.archive}/{batch_id}"
        claimed_df = self.spark.read.schema(_CLAIM_SCHEMA).parquet(
            f"{self.arrivals}/{batch_id}"
        )
        claimed_df.mapInArrow(
            partial(_move_files, self._made(self.folder), self._made(archive_dir)),
            _CLAIM_SCHEMA,
        ).count()
        self._made(f"{archive_dir}/{_FINISHED_MARKER}")

    def _current_pass(self) -> int:
        file_system, marker_glob = locate(
            self.spark, f"{self.archive}/*/{_FINISHED_MARKER}"
        )
        return len(file_system.globStatus(marker_glob) or [])

    def _is_claimed(self, batch_id: int) -> bool:
        return bool(glob(self.spark, f"{self.arrivals}/{batch_id}/_SUCCESS"))

    def _made(self, path: str) -> str:
        """Create a directory if it does not exist and return its Arrow-compatible URI."""
        file_system, location = locate(self.spark, path)
        file_system.mkdirs(location)
        return re.sub(
            "^s3a:", "s3:", file_system.makeQualified(location).toUri().toASCIIString()
        )


def _get_file_metadata(file: FileInfo) -> dict:
    return {
        "file_name": file.base_name,
        "size": file.size,
        "modified_nanos": file.mtime_ns,
    }


def _is_file_unchanged(
    file_system: FileSystem, path: str, expected_metadata: dict
) -> bool:
    return (
        _get_file_metadata(file_system.get_file_info(path)).items()
        <= expected_metadata.items()
    )


def _list_files(
    folder_uri: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, landing_dir = FileSystem.from_uri(folder_uri)
    entries = file_system.get_file_info(FileSelector(landing_dir))
    ready_files = (
        file
        for file in entries
        if file.is_file and file.extension == "csv" and file.base_name[0] not in "._"
    )
    for files in batched(map(_get_file_metadata, ready_files), 10_000):
        yield pa.RecordBatch.from_pylist(files)


def _read_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each file into ``csv_text``. Files modified since the listing are deferred to the next ingestion batch."""
    file_system, landing_dir = FileSystem.from_uri(folder_uri)
    for file in (file for batch in batches for file in batch.to_pylist()):
        path = f"{landing_dir}/{file['file_name']}"
        try:
            with file_system.open_input_stream(path) as input_stream:
                text = input_stream.read().decode("utf-8-sig", "replace")
        except FileNotFoundError:
            continue
        if _is_file_unchanged(file_system, path, file):
            yield pa.RecordBatch.from_pylist([file | {"csv_text": text}])


def _move_files(
    folder_uri: str, shelf_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Archive unchanged files. If an earlier attempt archived one, a file with the same name is a new arrival."""
    (file_system, landing_dir), (_, archive_dir) = FileSystem.from_uri(
        folder_uri
    ), FileSystem.from_uri(shelf_uri)
    for batch in batches:
        for file in batch.to_pylist():
            path = f"{landing_dir}/{file['file_name']}"
            archive_path = f"{archive_dir}/{file['file_name']}"
            if not file_system.get_file_info(
                archive_path
            ).is_file and _is_file_unchanged(file_system, path, file):
                file_system.move(path, archive_path)
        yield batch
