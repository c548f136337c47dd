WITH forecasts AS (
    SELECT *, obs_value - lag(obs_value) OVER (PARTITION BY market_id, series_name ORDER BY month_end) AS miss
    FROM {monthly_last_value}
), held_out AS (
    SELECT * FROM forecasts WHERE miss IS NOT NULL WINDOW series AS (PARTITION BY market_id, series_name)
    QUALIFY 5 * row_number() OVER (series ORDER BY month_end) > 4 * count(*) OVER series
)
SELECT market_id, series_name, count(*) AS n_test, min(month_end) AS first_test_month,
       avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL WHEN min(obs_value) = max(obs_value) THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(obs_value) END AS r2
FROM held_out GROUP BY market_id, series_name
