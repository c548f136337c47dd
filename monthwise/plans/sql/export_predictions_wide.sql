SELECT market_id, target_name, forecast_date, first(actual ORDER BY place) FILTER (actual IS NOT NULL) AS actual,
       max(predicted) FILTER (place = 1) AS lasso, max(predicted) FILTER (place = 2) AS stacked,
       max(predicted) FILTER (place = 3) AS mlr, max(predicted) FILTER (place = 4) AS random_forest,
       max(predicted) FILTER (place = 5) AS svr
FROM (
    SELECT *, list_position(['lasso', 'stacked', 'mlr', 'random_forest', 'svr'], model_name) AS place
    FROM {read_forecast_files}
) WHERE place IS NOT NULL GROUP BY ALL
