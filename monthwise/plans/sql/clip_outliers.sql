WITH months AS (
    SELECT *, 5 * row_number() OVER (series ORDER BY month_end) <= 4 * count(*) OVER series AS is_train
    FROM {monthly_last_value} WINDOW series AS (PARTITION BY market_id, series_name)
), quartiles AS (
    SELECT market_id, series_name, quantile_cont(obs_value, [0.25, 0.75]) AS q,
           quantile_cont(obs_value, [0.25, 0.75]) FILTER (is_train) AS t
    FROM months GROUP BY ALL
)
SELECT market_id, series_name, month_end, obs_value,
       q[1] - 1.5 * (q[2] - q[1]) AS lower_bound, q[2] + 1.5 * (q[2] - q[1]) AS upper_bound,
       CASE WHEN obs_value IS NOT NULL THEN least(greatest(obs_value, lower_bound), upper_bound) END AS clipped_value,
       CASE WHEN obs_value IS NOT NULL THEN
           least(greatest(obs_value, t[1] - 1.5 * (t[2] - t[1])), t[2] + 1.5 * (t[2] - t[1]))
       END AS train_clipped_value
FROM months JOIN quartiles USING (market_id, series_name)
