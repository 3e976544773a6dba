"""Train a character-level span tagger on labelled examples and run it on texts of any length.

Each text is split into overlapping windows that are decoded independently. Consecutive windows that contain a
span are then merged: each character takes its emission scores from the window in which it has the most context,
and Viterbi decoding is applied to the whole run. A span can therefore cross any number of windows.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, xxhash64

from riskframe.llm import bilstm_crf
from riskframe.llm.batches import all_characters, code_points, concat_ranges, run_starts
from riskframe.llm.tables import saved_steps, downsample

TRAINING_WINDOW = 64
CORE, MARGIN = 336, 24
MAX_KINDS = 100

Span = tuple[str, int, int]
Ranges = Sequence[tuple[int, int]]

_OTHER_LETTER, _OTHER_CAPITAL, _OTHER, _SYMBOLS = range(128, 132)
_WINDOW_BATCH_SIZE = 1200


@dataclass(frozen=True)
class Tagger:
    """Span kinds and model weights. Uses BIO tags: 2n + 1 begins a span of kind n, and 2n + 2 continues it."""

    kinds: tuple[str, ...]
    weights: bilstm_crf.Weights


def build_symbol_table() -> np.ndarray:
    """Build the lookup table from code point to model input symbol.

    All digits share one symbol, as does all whitespace. Other ASCII maps to itself, and the rest by character class.
    """
    characters = all_characters()
    symbols = np.full(len(characters), _OTHER, np.uint8)
    symbols[np.strings.isalpha(characters)] = _OTHER_LETTER
    symbols[np.strings.isupper(characters)] = _OTHER_CAPITAL
    symbols[:128] = np.arange(128)
    symbols[np.strings.isspace(characters)] = ord(" ")
    symbols[np.strings.isdecimal(characters)] = ord("0")
    return symbols


def train(
    labelled_df: DataFrame,
    max_windows: int = 20_000,
    steps: int = 700,
    hidden_size: int = 12,
    seed: int = 0,
) -> Tagger:
    """Fit a tagger to rows of ``text`` and ``spans`` (kind, start, end).

    Executors split the texts into windows of ``TRAINING_WINDOW`` characters. A random sample of at most
    ``max_windows`` is collected to the driver for training: up to three quarters with a span and a quarter without.
    Null texts and incomplete spans are ignored. If there are no spans, the tagger predicts none.
    """
    valid_spans = F.filter(
        "spans",
        lambda span: span.kind.isNotNull()
        & (span.start >= 0)
        & (span.end > span.start),
    )
    with saved_steps(labelled_df.sparkSession, "tagger") as save:
        examples_df = save(
            labelled_df.filter(F.length("text") > 0).select(
                "text", valid_spans.alias("spans")
            )
        )
        kinds_df = (
            examples_df.select(explode("spans.kind")).distinct().limit(MAX_KINDS + 1)
        )
        kinds = tuple(sorted(kind for (kind,) in kinds_df.collect()))
        if len(kinds) > MAX_KINDS:
            raise ValueError(f"A tagger learns at most {MAX_KINDS} kinds of span")
        schema = "symbols BINARY, tags BINARY, marked BOOLEAN"
        windows_df, sample = (
            save(
                examples_df.mapInArrow(
                    lambda batches: _training_windows(batches, kinds), schema
                )
            ),
            [],
        )
        for has_span, quota in (
            (True, max_windows - max_windows // 4),
            (False, max_windows // 4),
        ):
            stratum_df = downsample(windows_df.filter(col("marked") == has_span), quota)
            sample += stratum_df.orderBy(xxhash64("symbols", "tags")).take(quota)

    rng = np.random.default_rng(seed)
    weights = bilstm_crf.init_weights(_SYMBOLS, 2 * len(kinds) + 1, hidden_size, 8, rng)
    if not any(window.marked for window in sample):
        return Tagger((), weights)
    symbols, tags = (
        np.frombuffer(b"".join(window[name] for window in sample), np.uint8)
        .reshape(-1, TRAINING_WINDOW)
        .T
        for name in ("symbols", "tags")
    )
    bilstm_crf.fit(weights, symbols, tags, steps, rng)
    return Tagger(kinds, weights)


def predict_spans(
    tagger: Tagger,
    texts: Sequence[str],
    symbol_table: np.ndarray,
    target_ranges: Sequence[Ranges] | None = None,
) -> list[list[Span]]:
    """Predict the spans in each full text. ``symbol_table`` comes from ``build_symbol_table()``.

    If per-text ``target_ranges`` are given, spans that overlap none of them may be omitted and their windows skipped.
    """
    predictions = [[] for _ in texts]
    target_ranges = (
        [[(0, len(text))] for text in texts] if target_ranges is None else target_ranges
    )
    texts = [
        text if ranges else ""
        for text, ranges in zip(texts, target_ranges, strict=True)
    ]
    window_counts = np.array([-(-len(text) // CORE) for text in texts], np.int64)
    if not tagger.kinds or not window_counts.any():
        return predictions
    # Concatenate the texts, padding each to a whole number of windows plus a margin on either side.
    padded = (
        " " * MARGIN + text.ljust(count * CORE + MARGIN)
        for text, count in zip(texts, window_counts)
    )
    symbols = symbol_table.take(code_points("".join(padded)))
    text_ids = np.repeat(np.arange(len(texts)), window_counts)
    window_positions = concat_ranges(np.zeros_like(window_counts), window_counts)
    active, scores = _decode_runs(
        tagger.weights,
        symbols,
        text_ids,
        _overlapping_windows(target_ranges, window_counts),
    )

    run_offsets = run_starts(active + text_ids[active] - np.arange(len(active)))
    run_lengths = np.diff(run_offsets, append=len(active))
    for length in set(run_lengths.tolist()):
        batch = run_offsets[run_lengths == length]
        run_scores = np.concatenate(
            [scores[:, :, batch + offset] for offset in range(length)]
        )
        for window, path in zip(
            active[batch],
            bilstm_crf.viterbi_decode(run_scores, tagger.weights["transitions"]).T,
        ):
            text_id, offset = text_ids[window], int(window_positions[window]) * CORE
            predictions[text_id] += _path_to_spans(
                path[: len(texts[text_id]) - offset], tagger.kinds, offset
            )
    return [sorted(spans, key=lambda span: span[1]) for spans in predictions]


def _overlapping_windows(
    target_ranges: Sequence[Ranges], window_counts: np.ndarray
) -> np.ndarray:
    """Return the global indices of windows whose cores overlap the ranges, given each text's window count."""
    is_target = np.zeros(window_counts.sum(), bool)
    for first_window, ranges in zip(
        np.cumsum(window_counts) - window_counts, target_ranges
    ):
        for start, end in ranges:
            is_target[
                first_window + start // CORE : first_window + math.ceil(end / CORE)
            ] = True
    return np.flatnonzero(is_target)


def _decode_runs(
    weights: bilstm_crf.Weights,
    symbols: np.ndarray,
    text_ids: np.ndarray,
    target_windows: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return complete runs of windows that contain a span, with their scores.

    Every run that includes one of ``target_windows`` is returned. The targets and their neighbours are decoded
    first. If a run may extend beyond them, the rest of that text is decoded too.
    """
    window_ids = np.arange(len(text_ids))
    starts = window_ids * CORE + text_ids * 2 * MARGIN
    gapped_ids = window_ids + text_ids

    def mask_with_neighbours(windows: np.ndarray) -> np.ndarray:
        return np.isin(gapped_ids, gapped_ids[windows, None] + [-1, 0, 1])

    is_decoded = mask_with_neighbours(target_windows)
    active, scores = _decode_windows(weights, symbols, starts, window_ids[is_decoded])
    incomplete_texts = text_ids[mask_with_neighbours(active) & ~is_decoded]
    if not len(incomplete_texts):
        return active, scores
    extra_active, extra_scores = _decode_windows(
        weights,
        symbols,
        starts,
        window_ids[np.isin(text_ids, incomplete_texts) & ~is_decoded],
    )
    active = np.concatenate([active, extra_active])
    scores = np.concatenate([scores, extra_scores], axis=2)
    return np.sort(active), scores[:, :, np.argsort(active)]


def _decode_windows(
    weights: bilstm_crf.Weights,
    symbols: np.ndarray,
    starts: np.ndarray,
    window_ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the ``window_ids`` whose best path contains a span, and the emission scores of their cores."""
    active, core_scores = [], []
    for batch in np.array_split(window_ids, -(-len(window_ids) // _WINDOW_BATCH_SIZE)):
        positions = np.arange(CORE + 2 * MARGIN)[:, None] + starts[batch]
        scores = bilstm_crf.emissions(weights, symbols[positions])
        active_indices = np.flatnonzero(
            bilstm_crf.has_span(scores, weights["transitions"])
        )
        active.append(batch[active_indices])
        core_scores.append(scores[MARGIN:-MARGIN, :, active_indices])
    return np.concatenate(active), np.concatenate(core_scores, axis=2)


def _path_to_spans(path: np.ndarray, kinds: Sequence[str], offset: int) -> list[Span]:
    kind_ids = (path + 1) // 2
    starts = np.union1d(run_starts(kind_ids), np.flatnonzero(path % 2)).tolist()
    runs = zip(starts, [*starts[1:], len(path)])
    return [
        (kinds[kind_ids[start] - 1], offset + start, offset + end)
        for start, end in runs
        if kind_ids[start]
    ]


def _training_windows(
    batches: Iterator[pa.RecordBatch], kinds: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    symbol_table = build_symbol_table()
    for batch in batches:
        windows = (
            _example_to_windows(row["text"], row["spans"] or [], kinds, symbol_table)
            for row in batch.to_pylist()
        )
        symbols, tags = map(np.concatenate, zip(*windows))
        columns = [list(map(bytes, symbols)), list(map(bytes, tags)), tags.any(axis=1)]
        yield pa.record_batch(columns, ["symbols", "tags", "marked"])


def _example_to_windows(
    text: str, spans: list[dict], kinds: Sequence[str], symbol_table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a text's symbols and tags, one row per window. Left padding varies so the model cannot learn positions."""
    left_pad = zlib.crc32(text.encode()) % TRAINING_WINDOW
    padded = " " * left_pad + text + " " * (-(left_pad + len(text)) % TRAINING_WINDOW)
    tags = np.zeros(len(padded), np.uint8)
    text_tags = tags[left_pad : left_pad + len(text)]
    for span in spans:
        text_tags[span["start"] : span["end"]] = 2 * kinds.index(span["kind"]) + 2
        text_tags[span["start"] : span["start"] + 1] -= 1
    return symbol_table.take(code_points(padded)).reshape(
        -1, TRAINING_WINDOW
    ), tags.reshape(-1, TRAINING_WINDOW)
