"""DuckDB SQL queries for the graph analysis jobs."""

from remitwatch.plans.shared_sql import CLEAN_LOGS

FRAUD_RING_COMPONENTS = f"""
WITH RECURSIVE {CLEAN_LOGS},
frauds AS (FROM clean_transfers WHERE is_fraud = 1),
links AS (SELECT user_id AS here, recipient_id AS there FROM frauds UNION SELECT recipient_id, user_id FROM frauds),
reachable(account_id, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT account_id, there FROM reachable JOIN links ON here = other
), members AS (
    SELECT account_id, min(other) AS ring_id, count(*) AS ring_accounts FROM reachable GROUP BY ALL
), ring_sizes AS (
    SELECT ring_id, count(*) AS ring_transfers FROM frauds JOIN members ON account_id = user_id GROUP BY ALL
)
SELECT account_id, ring_id, ring_accounts, ring_transfers FROM members JOIN ring_sizes USING (ring_id)
"""

_EDGE_CTES = """
links AS MATERIALIZED (
    SELECT user_id, recipient_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM clean_transfers GROUP BY user_id, recipient_id
), accounts AS (
    SELECT user_id AS account_id FROM links UNION SELECT recipient_id FROM links
)"""

HOPS_FROM_KNOWN_FRAUD = f"""
WITH RECURSIVE {CLEAN_LOGS}, {_EDGE_CTES},
reached(account_id, hops, nearest_source) USING KEY (account_id) AS (
    SELECT DISTINCT recipient_id, 0, recipient_id FROM clean_transfers WHERE is_fraud = 1
    UNION ALL
    SELECT recipient_id, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links ON user_id = account_id
    WHERE recipient_id NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY recipient_id
)
SELECT account_id, hops, nearest_source FROM accounts LEFT JOIN reached USING (account_id)
"""

_RISK_ITERATION_CTES = ",".join(f"""
risk_{step + 1} AS MATERIALIZED (
    SELECT account_id, start, 0.15 * start + 0.85 * (coalesce(received, 0) + start * (
        SELECT coalesce(sum(risk), 0) FROM risk_{step} WHERE account_id NOT IN (SELECT user_id FROM links)
    )) AS risk
    FROM risk_0 LEFT JOIN (
        SELECT recipient_id AS account_id, sum(risk * share) AS received
        FROM risk_{step} JOIN links ON user_id = account_id GROUP BY recipient_id
    ) USING (account_id)
)""" for step in range(20))

FRAUD_RISK_PROPAGATION = f"""
WITH {CLEAN_LOGS}, {_EDGE_CTES},
risk_0 AS MATERIALIZED (
    SELECT account_id, coalesce(sum(is_fraud) / nullif(sum(sum(is_fraud)) OVER (), 0), 0) AS start, start AS risk
    FROM accounts LEFT JOIN clean_transfers ON recipient_id = account_id GROUP BY account_id
), {_RISK_ITERATION_CTES}
SELECT account_id, risk FROM risk_20
"""
