"""DuckDB reference query for calibration, the only exact result in ``riskframe.queries.models``."""

from riskframe.queries.common_sql import FIRST_ENTRIES

# Max-min formula for isotonic regression: fit(i) = max over j <= i of min over k >= i of the fraud rate on [j, k].
CALIBRATED_SCORES = f"""
    WITH counts AS (
        SELECT risk_score, count(*) AS labelled, count(*) FILTER (is_fraud) AS confirmed
        FROM {FIRST_ENTRIES} JOIN fraud_labels USING (transaction_id)
        WHERE risk_score BETWEEN 0 AND 1 GROUP BY risk_score),
    spans AS (
        SELECT low.risk_score AS low_score, high.risk_score AS high_score,
               sum(high.confirmed) OVER so_far / sum(high.labelled) OVER so_far AS rate
        FROM counts low JOIN counts high ON low.risk_score <= high.risk_score
        WINDOW so_far AS (PARTITION BY low.risk_score ORDER BY high.risk_score))
    SELECT risk_score, labelled, confirmed, max(least_rate) AS fraud_probability
    FROM (SELECT *, min(rate) OVER (PARTITION BY low_score ORDER BY high_score DESC) AS least_rate FROM spans)
    JOIN counts ON risk_score = high_score GROUP BY ALL"""
