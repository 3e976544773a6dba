"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output is
written to shared storage and read back as the next stage's input.

Columns outside the ``documents`` schema are dropped regardless of name, and empty input gives empty output. Each
of the first two stages drops null and empty texts; later stages would keep them and pack each as one end token.
Duplicate rows are retained until the third stage deduplicates them. Nulls in other columns are passed through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, when

from riskframe.folders import materialize, temporary_tables
from riskframe.llm import jaccard, language, packing, quality, secret_scan
from riskframe.llm.queries import WORD_TOKENIZER, read_documents
from riskframe.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from riskframe.llm.vocabularies import vocabulary_path
from riskframe.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently classified as a corpus language, and fill null ``lang`` with the prediction."""
    classified_df = language.filter_by_language(docs, language.train(docs))
    return classified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the cutoffs calibrated for their language."""
    metrics_df = quality.measure(docs)
    cutoffs = quality.calibrate_cutoffs(
        metrics_df, read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        quality.apply_cutoffs(metrics_df, cutoffs)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on 5-word shingles, keeping the smallest id in each cluster."""
    groups = jaccard.jaccard_join(docs, width=5, percent=80)
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), groups)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every detected secret and recompute ``n_chars`` for the modified texts."""
    masked = secret_scan.find_secrets(docs).withColumn(
        "text", secret_scan.mask_spans(col("text"), col("secrets"))
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into one row per chunk, with token ids and position, for ``packing.assemble_sequences``."""
    chunks_df = packing.tokenize_and_chunk(
        docs, vocabulary_path(WORD_TOKENIZER), by_word=True
    )
    return packing.pack(chunks_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    *cleaning_stages, (final_name, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with temporary_tables(spark, "corpus") as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline from the command line and write one row per sequence."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
