"""Calibrate upstream ledger risk scores to fraud probabilities."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from riskframe.operators.keyed import first_per_key
from riskframe.sinks.files import write_table


def run_calibration(
    entries_df: DataFrame, labels_df: DataFrame, output_dir: str
) -> DataFrame:
    """Fit an isotonic regression from risk score to fraud rate, using each transaction's first entry.

    Entries are first aggregated by score, which leaves at most 101 weighted points to fit. Writes the
    aggregates to ``counts`` and the result to ``mapping`` under ``output_dir``.
    """
    scores_df = entries_df.select("transaction_id", "entry_id", "risk_score")
    per_score_df = (
        first_per_key(scores_df, ["transaction_id"], ["entry_id"])
        .filter(col("risk_score").between(0, 1))
        .join(labels_df, "transaction_id")
        .groupBy("risk_score")
        .agg(count("*").alias("labelled"), count_if("is_fraud").alias("confirmed"))
    )
    counts_df = write_table(per_score_df, f"{output_dir}/counts")
    training_df = counts_df.withColumns(
        {
            "features": col("risk_score").cast("double"),
            "label": col("confirmed") / col("labelled"),
        }
    )
    model = IsotonicRegression(
        weightCol="labelled", predictionCol="fraud_probability"
    ).fit(training_df)
    return write_table(
        model.transform(training_df).drop("features", "label"), f"{output_dir}/mapping"
    )
