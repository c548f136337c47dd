WITH months AS (
    FROM {monthly_readings} JOIN markets USING (market_id)
    WHERE obs_value IS NOT NULL AND series_name IN ('equity_index', 'fx_rate')
)
SELECT peer_group_id, series_name, a.market_id AS market_a, b.market_id AS market_b, count(*) AS n_months,
       CASE WHEN min(a.obs_value) < max(a.obs_value) AND min(b.obs_value) < max(b.obs_value)
            THEN corr(a.obs_value, b.obs_value) END AS correlation
FROM months a JOIN months b USING (peer_group_id, series_name, month_start)
WHERE a.market_id < b.market_id GROUP BY ALL
