"""Run the corpus operators on a directory of tables. Results contain counts and digests instead of full texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from riskframe.folders import materialize
from riskframe.llm import (
    byte_bpe,
    chat,
    language,
    packing,
    quality,
    secret_scan,
    span_tagger,
)
from riskframe.llm.embedding_dedup import near_duplicates
from riskframe.llm.expressions import count_spans_of_kind, format_spans
from riskframe.llm.jaccard import jaccard_join
from riskframe.llm.pii import detect_pii
from riskframe.llm.pii_examples import generate_labelled_passages
from riskframe.llm.pii_patterns import PATTERNS
from riskframe.llm.tables import read_corpus_table
from riskframe.llm.vocabularies import vocabulary_path
from riskframe.sources.tables import ensure_min_partitions

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the base rules and its language's cutoffs."""
    metrics = materialize(
        quality.measure(read_documents(spark, data_dir)).drop("text"), "quality-counts"
    )
    cutoffs = quality.calibrate_cutoffs(
        metrics, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.apply_cutoffs(metrics, cutoffs).select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors (cosine >= 0.93) within each label and flag each cluster's representative."""
    clusters = near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def packed_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's placement and token id checksum."""
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer_path, by_word=True
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, linking at Jaccard similarity >= 90% on 3-word shingles."""
    clusters = jaccard_join(read_documents(spark, data_dir), width=3, percent=90)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, plus all detected spans."""
    docs = read_documents(spark, data_dir)
    detections = detect_pii(docs, span_tagger.train(generate_labelled_passages(docs)))
    return _span_report(detections, list(PATTERNS), col("pattern_spans"), col("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the base rule matches, plus all detected spans."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    detections = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_spans = F.filter("secrets", lambda span: span.kind.isin(kinds))
    return _span_report(detections, kinds, base_spans, col("secrets"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    is_holdout = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", is_holdout)
    model = language.train(docs.filter(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its ids and decoded bytes."""
    ranks_path = vocabulary_path(BYTE_RANKS, tokenizer_dir)
    decoded = byte_bpe.decode(
        byte_bpe.encode(read_documents(spark, data_dir), ranks_path), ranks_path
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return decoded.select("doc_id", "n_tokens", *digests)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the output and compute audit digests of the turns and the loss text.

    Each part of a long conversation is parsed independently. Only the resulting strings are combined for hashing.
    """
    formatted = col("formatted")
    count_cols = ["n_turns", "formatted_chars"]
    text_cols = ["lines", "trained"]
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_turns(formatted)
    )
    parts = parsed.withColumns(
        {
            "n_turns": size("turns"),
            "formatted_chars": length(formatted),
            "lines": array_join(lines, ""),
            "trained": chat.extract_loss_text(formatted, col("loss_spans")),
        }
    )
    concat_exprs = [
        array_join(sort_array(collect_list(struct("part", name)))[name], "")
        for name in text_cols
    ]
    multi_part = (
        parts.filter(col("n_parts") > 1)
        .groupBy("conv_id")
        .agg(*map(F.sum, count_cols), *concat_exprs)
    )
    single_part = parts.filter(col("n_parts") == 1).select(
        "conv_id", *count_cols, *text_cols
    )
    return single_part.union(multi_part).select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _span_report(
    detections: DataFrame, kinds: Sequence[str], base_spans: Column, spans: Column
) -> DataFrame:
    return detections.select(
        "doc_id",
        *[count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
