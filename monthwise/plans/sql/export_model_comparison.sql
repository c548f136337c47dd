SELECT market_id, target_name, model_name, count(*) AS n_scored, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL WHEN min(actual) = max(actual) THEN (max(abs(miss)) = 0)::DOUBLE
            ELSE 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM (SELECT *, actual - predicted AS miss FROM {read_forecast_files}) WHERE miss IS NOT NULL GROUP BY ALL
