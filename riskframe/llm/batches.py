"""Arrow and numpy helpers for batch text processing in bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskframe.llm.expressions import columns_except

SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch, in order. ``codes`` indexes ``vocabulary``; ``owners`` indexes the texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def with_batch_columns(
    df: DataFrame,
    schema: str,
    init_task: Callable[[], Callable],
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns with the same names.

    Each task calls ``init_task()`` once. The returned function receives ``inputs`` as Arrow arrays, sliced by the
    byte size of the first input, and returns one sequence per new column. Other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = init_task()
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in slice_by_bytes(arrays[0], slice_bytes):
                columns = batch_func(*[array[row_slice] for array in arrays])
                output_arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(output_arrays, fields=fields)
        # The Python worker outlives the task, so release memory the JVM may need for the next stage.
        pa.default_memory_pool().release_unused()

    result_struct = arrow_udf(process_batches, output_schema)(struct(*inputs))
    return df.select(
        *columns_except(df, output_schema.names), inline(F.array(result_struct))
    )


def vectorize_row_function(row_func: Callable[..., tuple]) -> Callable[..., Sequence]:
    """Wrap a per-row function that returns a tuple as a batch function for ``with_batch_columns``."""
    return lambda *arrays: list(
        zip(*map(row_func, *[array.to_pylist() for array in arrays]))
    )


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about ``slice_bytes`` each over a string or binary array. Values are never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = run_starts(np.cumsum(sizes, dtype=np.int64) // slice_bytes).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return every code point as a one-character string, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit values using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` consecutive 64-bit hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for offset in range(1, width):
        combined = splitmix64(combined) + hashes[offset : offset + n_windows]
    return combined


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)
