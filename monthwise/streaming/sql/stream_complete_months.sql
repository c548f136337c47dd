WITH wanted AS (
    SELECT unnest(
        ['gold', 'fx_reserves', 'inflation', 'oil', 'interest_rate', 'equity_index', 'fx_rate', 'money_supply']
    ) AS series_name
), arrivals AS (
    SELECT market_id, date_trunc('month', obs_date)::DATE AS month_start, series_name, min(loaded_at) AS arrived
    FROM indicator_values JOIN wanted USING (series_name)
    WHERE obs_date IS NOT NULL AND isfinite(obs_value) GROUP BY ALL
), months AS (
    SELECT market_id, month_start, list(series_name) AS present, max(arrived) AS arrived FROM arrivals GROUP BY ALL
)
SELECT market_id, month_start, len(present)::INT AS n_series,
       (SELECT coalesce(string_agg(series_name, ',' ORDER BY series_name), '')
        FROM wanted WHERE NOT list_contains(present, series_name)) AS waiting_for,
       CASE WHEN len(present) = 8 THEN arrived END AS ready_at
FROM months
