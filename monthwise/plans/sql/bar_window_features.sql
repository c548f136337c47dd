SELECT *, lag(close_price, 1) OVER w AS lag_1, lag(close_price, 3) OVER w AS lag_3,
       lag(close_price, 12) OVER w AS lag_12,
       lag(close_price, 1) OVER w - lag(close_price, 2) OVER w AS lagged_diff,
       CASE WHEN count(close_price) OVER past = 3 THEN avg(close_price) OVER past END AS past_mean_3,
       CASE WHEN count(close_price) OVER past = 3 THEN stddev_samp(close_price) OVER past END AS past_std_3,
       CASE WHEN count(close_price) OVER w12 = 12 THEN avg(close_price) OVER w12 END AS rolling_mean_12,
       CASE WHEN count(close_price) OVER w12 = 12 THEN stddev_samp(close_price) OVER w12 END AS rolling_std_12
FROM {distinct_bars}
WINDOW w AS (PARTITION BY ticker ORDER BY bar_ts),
       past AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), w12 AS (w ROWS 11 PRECEDING)
