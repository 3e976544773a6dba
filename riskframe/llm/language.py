"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. Each task pre-aggregates its counts, so its shuffle output is
about the size of the model (languages x buckets) regardless of input size. Prediction requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskframe.llm.batches import (
    all_characters,
    slice_by_bytes,
    code_points,
    text_or_empty,
    with_batch_columns,
)
from riskframe.llm.tables import saved_steps

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 26

_MAX_TASK_CELLS = 1 << 24
_SPACE = ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of n-gram bucket log probabilities for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bucket_bits: int


class _NgramHasher:
    """Hashes lowercased character n-grams into buckets. Non-letters count as spaces, and bucket 0 means no n-gram."""

    def __init__(self, max_order: int, bucket_bits: int):
        self.max_order = max_order
        self.bucket_bits = bucket_bits
        self.is_letter = np.strings.isalpha(all_characters())

    def features(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return a sparse text-by-bucket matrix as row start offsets and one bucket array per n-gram order."""
        padded = [
            f" {text}{' ' * self.max_order}"
            for text in pc.utf8_lower(texts).to_pylist()
        ]
        lengths = np.fromiter(map(len, padded), np.int64)
        char_codes = code_points("".join(padded) + " " * self.max_order)
        letter_mask = self.is_letter.take(char_codes)
        char_codes = np.where(letter_mask, char_codes, np.uint32(_SPACE))

        n_chars = lengths.sum()
        hashes = np.ones(n_chars, np.uint32)
        has_letter = np.zeros(n_chars, bool)
        buckets_by_order = []
        for offset in range(self.max_order):
            hashes = (
                (hashes ^ (hashes >> 15)) + char_codes[offset : offset + n_chars]
            ) * _HASH_FACTOR
            # Only count n-grams that start at or just before a letter, so none crosses into the next text.
            if offset < 2:
                has_letter |= letter_mask[offset : offset + n_chars]
            buckets_by_order.append(
                np.maximum(hashes >> (32 - self.bucket_bits), 1) * has_letter
            )
        return np.cumsum(lengths) - lengths, buckets_by_order


def train(
    labelled_docs: DataFrame,
    max_order: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, using n-gram orders 1 to ``max_order``.

    Texts that are null or have no letters are ignored. Duplicate rows count each time. With no usable rows, the
    model has no languages. A model larger than ``MAX_MODEL_CELLS`` raises ``ValueError`` before it is collected.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, counts in _count_buckets(
            batches, _NgramHasher(max_order, bucket_bits)
        ):
            seen_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen_buckets)),
                    "bucket": seen_buckets,
                    "n": counts[seen_buckets],
                }
            )

    partial_counts_df = (
        labelled_docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_ngrams, "lang STRING, bucket BIGINT, n BIGINT")
    )
    with saved_steps(labelled_docs.sparkSession, "language") as save:
        totals_df = save(
            partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        )
        if (
            totals_df.filter(col("bucket") == 0).count() << bucket_bits
            > MAX_MODEL_CELLS
        ):
            raise ValueError(
                "Too many languages for a model that can be broadcast; lower bucket_bits"
            )
        totals = totals_df.toArrow()

    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), 1 << bucket_bits))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["n"].to_numpy()
    log_priors = np.log(counts[:, 0] / counts[:, 0].sum())
    return LanguageModel(
        tuple(languages.to_pylist()),
        log_priors,
        _log_probabilities(counts, smoothing),
        max_order,
        bucket_bits,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior probability ``score``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently, including duplicates.
    Other columns are preserved unless their names collide with the new ones.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_probabilities)
    )
    languages = model.languages
    max_order = model.max_order
    bucket_bits = model.bucket_bits

    def make_predict_fn():
        hasher = _NgramHasher(max_order, bucket_bits)
        return lambda texts: _predict(
            texts, hasher, languages, *broadcast_weights.value
        )

    return with_batch_columns(
        docs, "lang_pred STRING, score DOUBLE", make_predict_fn, text_or_empty()
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``identify_language`` and keep rows scoring at least ``min_score`` in ``languages`` (default: all known)."""
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    return identify_language(docs, model).filter(
        col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    )


def _count_buckets(
    batches: Iterator[pa.RecordBatch], hasher: _NgramHasher
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield partial n-gram counts per bucket for each language. Bucket 0 holds the number of texts."""
    totals = defaultdict(lambda: np.zeros(1 << hasher.bucket_bits, np.int64))
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        for language in pc.unique(chunk["lang"]):
            offsets, buckets_by_order = hasher.features(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            counts = totals[language.as_py()]
            counts[0] += np.count_nonzero(
                np.maximum.reduceat(buckets_by_order[0], offsets)
            )
            for buckets in buckets_by_order:
                counts[1:] += np.bincount(buckets, minlength=len(counts))[1:]
            if len(totals) << hasher.bucket_bits > _MAX_TASK_CELLS:
                yield totals.popitem()
    yield from totals.items()


def _log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute smoothed log probabilities. Globally unseen buckets get 0 to avoid favouring low-resource languages."""
    is_seen = counts.any(axis=0)
    is_seen[0] = False
    smoothed = counts[:, is_seen] + smoothing
    weights = np.zeros(counts.shape, np.float32)
    weights[:, is_seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return weights


def _predict(
    texts: pa.Array,
    hasher: _NgramHasher,
    languages: Sequence[str],
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
) -> tuple[Sequence[str], np.ndarray]:
    if not languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    offsets, buckets_by_order = hasher.features(texts)
    has_letter = np.maximum.reduceat(buckets_by_order[0], offsets) > 0
    buckets_by_order = [buckets.astype(np.intp) for buckets in buckets_by_order]
    log_likelihoods = np.array(
        [
            np.add.reduceat(
                sum(map(row.take, buckets_by_order)), offsets, dtype=np.float64
            )
            for row in log_probabilities
        ]
    )
    # Average over the n-gram orders: they cover the same characters, so summing would overcount the evidence.
    log_joint = log_likelihoods / hasher.max_order + log_priors[:, None]
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    labels = np.array([*languages, UNDETERMINED], object)
    return (
        labels[np.where(has_letter, log_joint.argmax(axis=0), -1)],
        posterior * has_letter,
    )
