-- Lags and rolling statistics over a relation named series_months.
SELECT *, lag(obs_value, 1) OVER w AS lag_1, lag(obs_value, 3) OVER w AS lag_3,
       lag(obs_value, 6) OVER w AS lag_6, lag(obs_value, 12) OVER w AS lag_12,
       CASE WHEN count(obs_value) OVER w3 = 3 THEN avg(obs_value) OVER w3 END AS rolling_mean_3,
       CASE WHEN count(obs_value) OVER w3 = 3 THEN stddev_samp(obs_value) OVER w3 END AS rolling_std_3,
       CASE WHEN count(obs_value) OVER w6 = 6 THEN avg(obs_value) OVER w6 END AS rolling_mean_6,
       CASE WHEN count(obs_value) OVER w6 = 6 THEN stddev_samp(obs_value) OVER w6 END AS rolling_std_6,
       CASE WHEN count(obs_value) OVER w12 = 12 THEN avg(obs_value) OVER w12 END AS rolling_mean_12,
       CASE WHEN count(obs_value) OVER w12 = 12 THEN stddev_samp(obs_value) OVER w12 END AS rolling_std_12
FROM series_months
WINDOW w AS (PARTITION BY market_id, series_name ORDER BY month_end),
       w3 AS (w ROWS 2 PRECEDING), w6 AS (w ROWS 5 PRECEDING), w12 AS (w ROWS 11 PRECEDING)
