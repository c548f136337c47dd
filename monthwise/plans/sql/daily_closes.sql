-- The last finite close of every ticker and day.
SELECT ticker, bar_ts::DATE AS trade_date, last(close_price ORDER BY bar_ts, fetched_at, close_price) AS close_price
FROM price_bars WHERE bar_ts IS NOT NULL AND isfinite(close_price) GROUP BY ALL
