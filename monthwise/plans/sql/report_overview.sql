WITH lines AS (
    SELECT *, min(forecast_date) OVER market AS span_start, max(forecast_date) OVER market AS span_end,
           CASE WHEN 5 * row_number() OVER (one_file ORDER BY forecast_date) > 4 * count(*) OVER one_file
                THEN actual - predicted END AS miss
    FROM {read_forecast_files}
    WINDOW market AS (PARTITION BY market_id), one_file AS (PARTITION BY market_id, target_name, model_name)
)
SELECT market_id, target_name, model_name, market_name, span_start, span_end, count(miss) AS n_scored,
       CASE WHEN count(miss) < 2 THEN NULL
            WHEN count(DISTINCT actual) FILTER (miss IS NOT NULL) = 1 THEN (max(abs(miss)) = 0)::DOUBLE
            ELSE 1 - avg(miss * miss) / var_pop(actual) FILTER (miss IS NOT NULL) END AS r2,
       avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM lines LEFT JOIN markets USING (market_id) GROUP BY ALL
