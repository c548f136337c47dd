WITH models AS (
    FROM saved_models
    QUALIFY row_number() OVER (
        PARTITION BY market_id, target_name, model_name ORDER BY trained_at DESC, model_id DESC
    ) = 1
), examples AS (
    SELECT 'equity_index' AS target_name, * FROM {equity_features}
    UNION ALL BY NAME SELECT 'fx_rate' AS target_name, * FROM {fx_features}
), cells AS (
    UNPIVOT (
        SELECT market_id, target_name, month_start, COLUMNS(* EXCLUDE (market_id, target_name, month_start))::DOUBLE
        FROM examples
    ) ON COLUMNS(* EXCLUDE (market_id, target_name, month_start)) INTO NAME feature_name VALUE x
), sums AS (
    SELECT model_id, month_start, count(*) AS n_terms,
           sum(weight * (x - coalesce(center, 0)) / coalesce(nullif(spread, 0), 1)) AS total
    FROM (SELECT model_id, market_id, target_name, unnest(terms, recursive := true) FROM models)
    JOIN cells USING (market_id, target_name, feature_name)
    WHERE feature_name != target_name
      AND isfinite(weight) AND isfinite(coalesce(center, 0)) AND isfinite(coalesce(spread, 0))
    GROUP BY ALL
)
SELECT model_id, market_id, target_name, model_name, month_start,
       CASE target_name WHEN 'fx_rate' THEN fx_rate ELSE equity_index END AS actual,
       intercept + coalesce(total, 0) AS predicted
FROM models JOIN examples USING (market_id, target_name) LEFT JOIN sums USING (model_id, month_start)
WHERE isfinite(intercept) AND len(terms) = coalesce(n_terms, 0)
