"""DuckDB SQL reference queries for the exact results of ``riskframe.queries.network``."""

_LINKS = """links AS MATERIALIZED (
    SELECT DISTINCT user_id, device_id FROM card_transactions
    WHERE user_id IS NOT NULL AND device_id IS NOT NULL)"""

_CONFIRMED = """confirmed AS MATERIALIZED (
    SELECT DISTINCT user_id FROM card_transactions JOIN fraud_labels USING (transaction_id)
    WHERE is_fraud AND user_id IS NOT NULL)"""

DEVICE_RINGS = f"""
    WITH RECURSIVE {_LINKS},
    spokes AS (SELECT user_id AS a, min(user_id) OVER (PARTITION BY device_id) AS b FROM links),
    neighbours AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reaches(user_id, other) AS (
        SELECT a, a FROM neighbours UNION SELECT user_id, b FROM reaches JOIN neighbours ON a = other),
    members AS (
        SELECT user_id, min(other) AS ring_id, count(*) AS ring_users FROM reaches
        GROUP BY user_id HAVING ring_users > 1),
    devices AS (
        SELECT ring_id, count(DISTINCT device_id) AS ring_devices
        FROM members JOIN links USING (user_id) GROUP BY ring_id)
    SELECT user_id, ring_id, ring_users, ring_devices FROM members JOIN devices USING (ring_id)"""

HOPS_TO_FRAUD = f"""
    WITH RECURSIVE {_LINKS}, {_CONFIRMED},
    reached(user_id, hops, nearest_source) USING KEY (user_id) AS (
        SELECT user_id, 0, user_id FROM confirmed
        UNION ALL
        SELECT far.user_id, min(hops) + 1, min(nearest_source)
        FROM reached JOIN links near USING (user_id) JOIN links far USING (device_id)
        WHERE far.user_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY far.user_id)
    SELECT * FROM reached"""

PROPAGATED_RISK = (
    f"""
    WITH {_LINKS}, {_CONFIRMED},
    step_0 AS (
        SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM confirmed) AS is_confirmed,
               (user_id IN (SELECT user_id FROM confirmed))::DOUBLE AS risk
        FROM links)"""
    + "".join(f""",
    step_{step + 1} AS (
        SELECT user_id, is_confirmed, 0.5 * is_confirmed::DOUBLE + 0.5 * avg(device_risk) AS risk
        FROM (SELECT *, avg(risk) OVER (PARTITION BY device_id) AS device_risk
              FROM links JOIN step_{step} USING (user_id))
        GROUP BY user_id, is_confirmed)""" for step in range(10))
    + " SELECT user_id, is_confirmed AS confirmed, risk FROM step_10"
)
