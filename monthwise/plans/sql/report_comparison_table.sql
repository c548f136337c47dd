WITH overview AS {report_overview}
SELECT market_id, unnest(['R² Score', 'MSE', 'MAE']) AS metric_name,
       unnest([printf('%.4f', f.r2), printf('%.2f', f.mse), printf('%.2f', f.mae)]) AS fx_model,
       unnest([printf('%.4f', e.r2), printf('%,d', round(e.mse)::HUGEINT), printf('%.2f', e.mae)]) AS equity_model
FROM (FROM overview WHERE target_name = 'fx_rate' AND model_name = 'stacked') f
FULL JOIN (FROM overview WHERE target_name = 'equity_index' AND model_name = 'lasso') e USING (market_id)
