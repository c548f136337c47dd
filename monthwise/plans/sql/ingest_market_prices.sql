WITH bars AS (
    SELECT c.source_id, b.*, date_trunc('month', b.bar_ts)::DATE AS month_start
    FROM source_catalog c JOIN price_bars b ON b.ticker = c.source_code
    WHERE c.source_kind = 'price' AND b.bar_ts >= coalesce(c.start_date, DATE '1900-01-01')
), months AS (
    SELECT source_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM bars GROUP BY source_id HAVING date_diff('month', min(month_start), max(month_start)) >= 11
), closes AS (
    SELECT source_id, month_start, last(close_price ORDER BY bar_ts, fetched_at, close_price) AS obs_value
    FROM bars WHERE isfinite(close_price) GROUP BY ALL
)
SELECT source_id, market_id, coalesce(series_name, source_code) AS series_name,
       last_day(month_start) AS obs_date, obs_value
FROM months LEFT JOIN closes USING (source_id, month_start) JOIN source_catalog USING (source_id)
