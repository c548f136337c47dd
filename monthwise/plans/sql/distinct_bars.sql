-- One row per ticker and time, with the newest finite close.
SELECT ticker, bar_ts,
       last(close_price ORDER BY fetched_at, close_price) FILTER (isfinite(close_price)) AS close_price
FROM price_bars WHERE bar_ts IS NOT NULL GROUP BY ALL
