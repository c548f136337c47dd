WITH files AS {read_forecast_files}, dates AS (
    SELECT market_id, f.line_no + e.line_no IS NOT NULL AS is_common, f.actual AS fx, e.actual AS equity
    FROM (FROM files WHERE target_name = 'fx_rate' AND model_name = 'stacked') f
    FULL JOIN (FROM files WHERE target_name = 'equity_index' AND model_name = 'lasso') e
    USING (market_id, forecast_date)
)
SELECT market_id, count(*) FILTER (is_common) AS n_common, count(fx + equity) AS n_pairs,
       CASE WHEN count(DISTINCT fx) FILTER (equity IS NOT NULL) > 1
             AND count(DISTINCT equity) FILTER (fx IS NOT NULL) > 1 THEN corr(fx, equity) END AS correlation,
       min(fx) AS fx_min, max(fx) AS fx_max, min(equity) AS equity_min, max(equity) AS equity_max
FROM dates GROUP BY market_id
