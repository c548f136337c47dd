SELECT market_id, target_name, currency_code,
       CASE WHEN is_rate THEN printf('%.2f', latest_actual::VARCHAR::DECIMAL(38, 2)::DOUBLE)
            ELSE printf('%,d', round(latest_actual)::HUGEINT) END AS latest_actual,
       CASE WHEN is_rate THEN printf('%.2f', latest_predicted::VARCHAR::DECIMAL(38, 2)::DOUBLE)
            ELSE printf('%,d', round(latest_predicted)::HUGEINT) END AS latest_predicted,
       CASE WHEN is_rate THEN printf('%.2f', latest_abs_error::VARCHAR::DECIMAL(38, 2)::DOUBLE)
            ELSE printf('%,d', round(latest_abs_error)::HUGEINT) END AS latest_abs_error,
       printf('%.2f%%', change_pct) AS change_pct, printf('%.2f%%', wape_pct) AS wape_pct
FROM (SELECT *, target_name = 'fx_rate' AS is_rate FROM {report_market_analysis})
WHERE (is_rate AND model_name = 'stacked') OR (target_name = 'equity_index' AND model_name = 'lasso')
