WITH history AS (SELECT * FROM indicator_values WHERE loaded_at < DATE '2025-02-01')
SELECT now.*, earlier.market_id IS NULL AS is_new
FROM {equity_features} now
LEFT JOIN (WITH indicator_values AS (FROM history) FROM {equity_features}) earlier USING (market_id, month_start)
