"""Byte-level BPE encoding and decoding with tiktoken and a local rank file. No shuffle is required."""

import base64
import re
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.llm.batches import (
    vectorize_row_function,
    text_or_empty,
    with_batch_columns,
)
from riskframe.llm.vocabularies import ID_TYPE, make_worker_loader

# Pre-tokenization pattern. Each pre-token is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that end a pre-token regardless of context: whitespace after non-whitespace, and
# punctuation after a letter or digit. The second case handles scripts that are written without spaces.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[.,;:!?/+、。，])")

SEGMENT_CHARS = 1 << 14


def split_at_safe_boundaries(text: str, min_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``min_chars`` characters, preserving its tokenization."""
    start = 0
    while start < len(text):
        boundary = SAFE_BOUNDARY.search(text, start + min_chars)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


class ByteBpeCodec:
    """Encoder and decoder built from the contents of a rank file. Special tokens are not supported."""

    def __init__(self, rank_text: str):
        lines = map(str.split, filter(None, rank_text.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._unsplit = None

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        parts = [
            self.encode_segment(segment)
            for segment in split_at_safe_boundaries(text, SEGMENT_CHARS)
        ]
        return np.concatenate([np.array(part, ID_TYPE) for part in parts or [[]]])

    def encode_segment(self, segment: str) -> list[int]:
        """Encode one segment from ``split_at_safe_boundaries`` as token ids."""
        if len(segment) <= 2 * SEGMENT_CHARS:
            return self._splitting.encode_ordinary(segment)
        # tiktoken's regex engine overflows its stack on long runs, so pre-tokenize long segments here.
        self._unsplit = self._unsplit or self._encoding(r"(?s).+")
        pre_tokens = regex.findall(SPLIT_PATTERN, segment)
        return [
            token
            for pre_token in pre_tokens
            for token in self._unsplit.encode_ordinary(pre_token)
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. Raise ``KeyError`` for an out-of-vocabulary id."""
        starts = range(0, len(ids), SEGMENT_CHARS)
        return b"".join(
            self._splitting.decode_bytes(ids[start : start + SEGMENT_CHARS].tolist())
            for start in starts
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """Tokenize each row's full ``text``, adding ``ids`` (little-endian 32-bit integers) and ``n_tokens``.

    Null text is treated as empty and has no tokens. Rows are encoded independently, including duplicates.
    Existing ``ids`` and ``n_tokens`` columns are replaced; all other columns are preserved.
    """
    load_codec = make_worker_loader(docs.sparkSession, rank_path, ByteBpeCodec)

    def init_task():
        codec = load_codec()

        def encode_text(text: str) -> tuple[bytes, int]:
            ids = codec.encode(text)
            return ids.tobytes(), len(ids)

        return vectorize_row_function(encode_text)

    return with_batch_columns(
        docs, "ids BINARY, n_tokens BIGINT", init_task, text_or_empty()
    )


def decode(encoded_df: DataFrame, rank_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The output is binary because a slice of a document's ids can end mid-character. The result is null if
    ``ids`` is null, has a byte length that is not a multiple of 4, or contains an out-of-vocabulary id.
    """
    load_codec = make_worker_loader(encoded_df.sparkSession, rank_path, ByteBpeCodec)

    def init_task():
        codec = load_codec()

        def decode_ids(ids: bytes | None) -> tuple[bytes | None]:
            try:
                return (
                    None if ids is None else codec.decode(np.frombuffer(ids, ID_TYPE)),
                )
            except (KeyError, ValueError):
                return (None,)

        return vectorize_row_function(decode_ids)

    return with_batch_columns(encoded_df, "decoded BINARY", init_task, col("ids"))
