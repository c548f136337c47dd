SELECT model_id, market_id, target_name, model_name, count(*) AS n_test, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL WHEN min(actual) = max(actual) THEN (max(abs(miss)) = 0)::DOUBLE
            ELSE 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM (
    SELECT *, actual - predicted AS miss FROM {score_saved_models} WINDOW model AS (PARTITION BY model_id)
    QUALIFY count(*) OVER model > 1 AND 5 * row_number() OVER (model ORDER BY month_start) > 4 * count(*) OVER model
) GROUP BY ALL
