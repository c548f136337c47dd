SELECT ticker, last_day(bar_ts) AS month_end, max(bar_ts) FILTER (isfinite(close_price)) AS close_ts,
       last(close_price ORDER BY bar_ts, fetched_at, close_price) FILTER (isfinite(close_price)) AS close_price
FROM price_bars WHERE bar_ts IS NOT NULL GROUP BY ALL
