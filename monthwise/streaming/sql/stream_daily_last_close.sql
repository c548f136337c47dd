SELECT ticker, bar_ts::DATE AS trade_date, max(bar_ts) AS close_ts,
       last(close_price ORDER BY bar_ts, fetched_at, close_price) AS close_price, count(DISTINCT bar_ts) AS n_bars
FROM price_bars WHERE isfinite(close_price) AND fetched_at <= bar_ts + INTERVAL 45 DAY GROUP BY ALL
