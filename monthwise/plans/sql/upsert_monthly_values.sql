WITH months AS (
    SELECT market_id, series_name, date_trunc('month', obs_date)::DATE AS month_start,
           last(obs_value ORDER BY obs_date, loaded_at, obs_value) FILTER (isfinite(obs_value)) AS previous_value
    FROM indicator_values WHERE loaded_at < DATE '2024-01-01' GROUP BY ALL
)
SELECT market_id, series_name, month_start, obs_value, previous_value,
       CASE WHEN months.market_id IS NULL THEN 'inserted'
            WHEN obs_value IS DISTINCT FROM previous_value THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM {monthly_readings} LEFT JOIN months USING (market_id, series_name, month_start)
