SELECT * EXCLUDE (line_no), actual - predicted AS forecast_error,
       min(actual) OVER one_file AS line_min, max(actual) OVER one_file AS line_max
FROM {read_forecast_files} WHERE forecast_date BETWEEN DATE '2012-01-01' AND DATE '2023-12-01'
WINDOW one_file AS (PARTITION BY market_id, target_name, model_name)
