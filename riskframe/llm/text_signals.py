"""Text quality signals: counts that indicate how closely a text resembles natural prose."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskframe.llm.batches import (
    all_characters,
    code_points,
    splitmix64,
    split_words,
    text_or_empty,
    window_hashes,
    with_batch_columns,
)

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 5

COUNTS = (
    "n_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
)

_IN_WORD, _SYMBOL, _LETTER, _CAPITAL = 1, 2, 4, 8


def with_text_counts(docs_df: DataFrame) -> DataFrame:
    """Add the following counts, computed over each row's full ``text``. All are 0 for null or empty text.

    - ``n_words``: words delimited by ASCII whitespace; ``word_chars``: the code points in those words.
    - ``n_repeat_words``: words in any 5-gram that is repeated within the text, including its first occurrence.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_symbols`` (characters in ``SYMBOLS``), ``n_letters`` and ``n_capitals``.

    Existing columns with these names are replaced; all others are preserved.
    """

    def make_batch_fn():
        classes = _character_classes()
        return lambda texts: [
            *_word_counts(texts),
            *_line_counts(texts),
            *_character_counts(texts, classes),
        ]

    return with_batch_columns(
        docs_df,
        ", ".join(f"{name} BIGINT" for name in COUNTS),
        make_batch_fn,
        text_or_empty(),
    )


def _character_classes() -> np.ndarray:
    characters = all_characters()
    is_letter = np.strings.isalpha(characters)
    classes = (
        _IN_WORD
        + _LETTER * is_letter
        + _CAPITAL * (is_letter & np.strings.isupper(characters))
    ).astype(np.uint8)
    classes[code_points(SYMBOLS)] |= _SYMBOL
    classes[code_points(WHITE_SPACE)] = 0
    return classes


def _character_counts(texts: pa.Array, classes: np.ndarray) -> list[np.ndarray]:
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    char_flags = classes.take(code_points(" ".join(texts.to_pylist()) + " "))
    starts = np.cumsum(lengths) - lengths
    flags = (_IN_WORD, _SYMBOL, _LETTER, _CAPITAL)
    return [
        np.add.reduceat(char_flags & flag, starts, dtype=np.int64) // flag
        for flag in flags
    ]


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, codes, text_ids = split_words(texts)
    # Salt each word hash with its text index so that n-grams never match between texts or across a text boundary.
    ngram_hashes = window_hashes(splitmix64((text_ids << 32) + codes), REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = np.concatenate(
        [order[duplicate_indices], order[duplicate_indices + 1]]
    )
    is_repeated = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        text_ids[is_repeated], minlength=len(texts)
    )


def _line_counts(texts: pa.Array) -> tuple[list[int], list[int]]:
    lines_by_text = [
        [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        for text in texts.to_pylist()
    ]
    return [len(lines) for lines in lines_by_text], [
        len(lines) - len(set(lines)) for lines in lines_by_text
    ]
