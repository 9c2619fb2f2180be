"""Shared common table expressions (CTEs) for the jobs' DuckDB reference queries.

They favor straightforward SQL over scalability, so that they validate the Spark plans independently
instead of mirroring their implementation.
"""

CLEAN_LOGS = """
clean_transfers AS (
    SELECT * FROM transfers WHERE COLUMNS(*) IS NOT NULL AND isfinite(amount) AND is_fraud IN (0, 1)
), clean_payments AS (
    SELECT * FROM payments
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(amount) AND transaction_successful IN (0, 1)
), clean_batch AS (
    SELECT * FROM new_transfers WHERE COLUMNS(*) IS NOT NULL AND isfinite(amount)
)"""

# Requires the clean_transfers CTE.
PERIODS = """
ordered AS (
    SELECT event_time, row_number() OVER (ORDER BY event_time) - 1 AS place, count(*) OVER () AS n
    FROM clean_transfers
), later_cuts AS (
    SELECT count(*) AS transfer_rows,
           min(event_time) FILTER (place = n * 8 // 10) AS validation_start,
           min(event_time) FILTER (place = n * 9 // 10) AS test_start
    FROM ordered
), train AS (
    SELECT *, (SELECT count(*) FROM ordered WHERE event_time < validation_start) AS train_rows
    FROM later_cuts
), cuts AS (
    SELECT transfer_rows, train_rows, event_time AS fit_start, validation_start, test_start
    FROM train JOIN ordered ON place = train_rows * 2 // 10
), periods AS (
    SELECT 'warmup' AS period, TIMESTAMP '-infinity' AS period_start, fit_start AS period_end FROM cuts
    UNION ALL SELECT 'fit', fit_start, validation_start FROM cuts
    UNION ALL SELECT 'validation', validation_start, test_start FROM cuts
    UNION ALL SELECT 'test', test_start, TIMESTAMP 'infinity' FROM cuts
), transfers_by_period AS (
    SELECT t.*, period, period_start
    FROM clean_transfers t JOIN periods ON event_time >= period_start AND event_time < period_end
)"""

# Requires both clean log CTEs and `described`: the transfers to compute features for, with their history_end.
FEATURES = """
sent AS (
    SELECT d.user_id, history_end, count(*) AS n, avg(amount) AS mean, sum(amount) AS total,
           stddev_samp(amount) AS std, count(DISTINCT recipient_id) AS partners
    FROM (SELECT DISTINCT user_id, history_end FROM described) d
    JOIN clean_transfers h ON h.user_id = d.user_id AND h.event_time < history_end
    GROUP BY ALL
), received AS (
    SELECT d.recipient_id, history_end, count(*) AS n, avg(amount) AS mean, sum(amount) AS total,
           stddev_samp(amount) AS std, count(DISTINCT user_id) AS partners
    FROM (SELECT DISTINCT recipient_id, history_end FROM described) d
    JOIN clean_transfers h ON h.recipient_id = d.recipient_id AND h.event_time < history_end
    GROUP BY ALL
), paid AS (
    SELECT d.user_id, history_end, count(*) AS n, avg(amount) AS mean, sum(amount) AS total,
           stddev_samp(amount) AS std, count(DISTINCT merchant_id) AS partners,
           avg(transaction_successful) AS success_rate, count(DISTINCT country) AS countries
    FROM (SELECT DISTINCT user_id, history_end FROM described) d
    JOIN clean_payments h ON h.user_id = d.user_id AND h.event_time < history_end
    GROUP BY ALL
), paired AS (
    SELECT d.user_id, d.recipient_id, history_end, count(*) AS n
    FROM (SELECT DISTINCT user_id, recipient_id, history_end FROM described) d
    JOIN clean_transfers h
      ON h.user_id = d.user_id AND h.recipient_id = d.recipient_id AND h.event_time < history_end
    GROUP BY ALL
), features AS (
    SELECT described.*,
           coalesce(sent.n, 0) AS sender_p2p_count,
           coalesce(sent.mean, 0) AS sender_p2p_mean,
           coalesce(sent.total, 0) AS sender_p2p_sum,
           coalesce(sent.std, 0) AS sender_p2p_std,
           coalesce(sent.partners, 0) AS sender_unique_recipients,
           coalesce((amount - sent.mean) / (sender_p2p_std + 1e-6), 0) AS sender_p2p_z_score,
           coalesce(received.n, 0) AS recipient_p2p_count,
           coalesce(received.mean, 0) AS recipient_p2p_mean,
           coalesce(received.total, 0) AS recipient_p2p_sum,
           coalesce(received.std, 0) AS recipient_p2p_std,
           coalesce(received.partners, 0) AS recipient_unique_senders,
           coalesce((amount - received.mean) / (recipient_p2p_std + 1e-6), 0) AS recipient_p2p_z_score,
           coalesce(amount / nullif(sent.mean + 1e-6, 0), 0) AS sender_p2p_amount_ratio,
           coalesce(amount / nullif(received.mean + 1e-6, 0), 0) AS recipient_p2p_amount_ratio,
           coalesce(paid.n, 0) AS sender_trans_count,
           coalesce(paid.mean, 0) AS sender_trans_mean,
           coalesce(paid.total, 0) AS sender_trans_sum,
           coalesce(paid.std, 0) AS sender_trans_std,
           coalesce(paid.partners, 0) AS sender_unique_merchant,
           coalesce(paid.success_rate, 0) AS trans_success_rate,
           coalesce(paid.countries, 0) AS trans_unique_countries,
           coalesce(paired.n, 0) AS pairs_p2p_count,
           hour(event_time)::INT AS hour,
           (isodow(event_time) - 1)::INT AS dayofweek,
           month(event_time)::INT AS month,
           (isodow(event_time) > 5)::INT AS is_weekend
    FROM described
    LEFT JOIN sent USING (user_id, history_end)
    LEFT JOIN received USING (recipient_id, history_end)
    LEFT JOIN paid USING (user_id, history_end)
    LEFT JOIN paired USING (user_id, recipient_id, history_end)
)"""

# Requires both clean log CTEs.
PERIOD_FEATURES = f"""{PERIODS},
described AS (SELECT *, period_start AS history_end FROM transfers_by_period WHERE period <> 'warmup'),
{FEATURES}"""

CSV_RECORDS = r"""
delivered AS (
    SELECT 'transfer_csv' AS source_table, *,
           ['Amount', 'Currency', 'EventTime', 'IsFraud', 'RecipientID', 'UserID'] AS required
    FROM transfer_csv
    UNION ALL
    SELECT 'payment_csv', *,
           ['Amount', 'Country', 'EventTime', 'MerchantID', 'TransactionSuccessful', 'UserID']
    FROM payment_csv
    UNION ALL
    SELECT 'batch_csv', *, ['Amount', 'Currency', 'EventTime', 'RecipientID', 'UserID'] FROM batch_csv
), split_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
               FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS cells
    FROM delivered
), headers AS (
    SELECT source_table, file_name, cells AS names,
           [name FOR name IN f.required IF len([c FOR c IN cells IF c = name]) IS DISTINCT FROM 1] AS lacking
    FROM (SELECT DISTINCT source_table, file_name, required FROM delivered) f
    LEFT JOIN (SELECT * FROM split_lines WHERE line_no = 1) USING (source_table, file_name)
), record_lines AS (
    SELECT * FROM split_lines JOIN headers USING (source_table, file_name)
    WHERE line_no > 1 AND length(line_text) > 0
), named_cells AS (
    SELECT *,
           length(name) > 0 AND NOT starts_with(name, 'Unnamed:') AS is_data,
           list_contains(required, name) AS is_required,
           length(cell) = 0 OR cell IN (
               'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) AS is_missing,
           CASE
               WHEN NOT is_required THEN true
               WHEN name = 'EventTime' THEN coalesce(year(TRY_CAST(cell AS TIMESTAMP)) > 0, false)
                   AND regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?')
               WHEN name LIKE '%ID' THEN regexp_full_match(cell, '[+-]?\d+')
                   AND TRY_CAST(cell AS BIGINT) IS NOT NULL
               WHEN name = 'Amount' THEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false)
               WHEN name IN ('IsFraud', 'TransactionSuccessful') THEN cell IN ('0', '1', 'True', 'False')
               ELSE true
           END AS converts
    FROM (
        SELECT source_table, file_name, line_no, required,
               unnest(names) AS name, unnest(cells) AS cell, generate_subscripts(names, 1) AS place
        FROM record_lines WHERE len(cells) = len(names)
    )
), by_record AS (
    SELECT source_table, file_name, line_no,
           CASE
               WHEN bool_or(is_data AND is_missing) THEN 'missing_value'
               WHEN bool_or(name = 'EventTime' AND NOT converts) THEN 'bad_time'
               WHEN bool_or(NOT converts) THEN 'bad_number'
           END AS cell_defect,
           TRY_CAST(max(cell) FILTER (name = 'EventTime') AS TIMESTAMP) AS event_time,
           TRY_CAST(max(cell) FILTER (name = 'UserID') AS BIGINT) AS user_id,
           TRY_CAST(max(cell) FILTER (name = 'RecipientID') AS BIGINT) AS recipient_id,
           TRY_CAST(max(cell) FILTER (name = 'MerchantID') AS BIGINT) AS merchant_id,
           TRY_CAST(max(cell) FILTER (name = 'Amount') AS DOUBLE) AS amount,
           max(cell) FILTER (name = 'Currency') AS currency,
           max(cell) FILTER (name = 'Country') AS country,
           (max(cell) FILTER (name = 'IsFraud') IN ('1', 'True'))::INT AS is_fraud,
           (max(cell) FILTER (name = 'TransactionSuccessful') IN ('1', 'True'))::INT AS transaction_successful,
           coalesce(list({'name': name, 'value': cell} ORDER BY place) FILTER (is_data AND NOT is_required), [])
               AS extras
    FROM named_cells GROUP BY source_table, file_name, line_no
), records AS (
    SELECT source_table, file_name, line_no, by_record.* EXCLUDE (source_table, file_name, line_no, cell_defect),
           CASE
               WHEN len(lacking) > 0 THEN 'bad_header'
               WHEN len(cells) IS DISTINCT FROM len(names) THEN 'bad_shape'
               ELSE cell_defect
           END AS reason
    FROM record_lines LEFT JOIN by_record USING (source_table, file_name, line_no)
), transfer_records AS (
    SELECT file_name, line_no, event_time, user_id, recipient_id, amount, currency, is_fraud
    FROM records WHERE source_table = 'transfer_csv' AND reason IS NULL
), payment_records AS (
    SELECT file_name, line_no, event_time, user_id, merchant_id, amount, country, transaction_successful
    FROM records WHERE source_table = 'payment_csv' AND reason IS NULL
), batch_records AS (
    SELECT file_name, line_no, event_time, user_id, recipient_id, amount, currency, extras
    FROM records WHERE source_table = 'batch_csv' AND reason IS NULL
)"""

# Check for NaN explicitly: Parquet statistics ignore it, and DuckDB prunes comparisons based on those statistics.
IS_PROBABILITY = "score BETWEEN 0 AND 1 AND NOT isnan(score)"

SCORES = f"""
scores AS (SELECT *, score >= 0.66::DOUBLE AS alert FROM past_scores WHERE {IS_PROBABILITY}),
labelled AS (SELECT * FROM scores WHERE is_fraud IN (0, 1))"""
