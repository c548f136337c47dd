SELECT ticker, dates[-1] AS latest_date, closes[-1] AS latest_close,
       CASE WHEN len(dates) > 30 THEN dates[-30] END AS base_date,
       CASE WHEN len(dates) > 30 THEN closes[-30] END AS base_close,
       CASE WHEN len(dates) > 30 THEN 100 * (latest_close - base_close) / nullif(base_close, 0)
            ELSE 0 END AS change_pct
FROM (
    SELECT ticker, list(trade_date ORDER BY trade_date) AS dates, list(close_price ORDER BY trade_date) AS closes
    FROM {daily_closes} GROUP BY ticker
)
