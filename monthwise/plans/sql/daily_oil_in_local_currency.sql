WITH sources AS (
    FROM source_catalog WHERE source_kind = 'price' AND series_name IN ('oil', 'fx_rate')
    QUALIFY row_number() OVER (PARTITION BY market_id, series_name ORDER BY source_id) = 1
)
SELECT market_id, trade_date, max(close_price) FILTER (series_name = 'oil') AS oil,
       max(close_price) FILTER (series_name = 'fx_rate') AS fx_rate, oil * fx_rate AS oil_local
FROM sources JOIN {daily_closes} ON ticker = source_code
WHERE start_date IS NULL OR trade_date >= start_date
GROUP BY market_id, trade_date HAVING count(*) = 2
