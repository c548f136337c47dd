SELECT market_id, target_name, model_name, currency_code, latest_date, actuals[-1] AS latest_actual,
       latest_predicted, abs(actuals[-1] - latest_predicted) AS latest_abs_error,
       CASE WHEN len(actuals) <= 30 THEN 0
            ELSE 100 * (actuals[-1] - actuals[-30]) / nullif(actuals[-30], 0) END AS change_pct, wape_pct
FROM (
    SELECT market_id, target_name, model_name, max(forecast_date) AS latest_date,
           list(actual ORDER BY forecast_date) AS actuals, last(predicted ORDER BY forecast_date) AS latest_predicted,
           100 * avg(abs(actual - predicted)) / nullif(avg(actual), 0) AS wape_pct
    FROM {read_forecast_files} GROUP BY ALL
) LEFT JOIN markets USING (market_id)
