WITH ready AS (
    SELECT market_id, sum(n_rows)::BIGINT AS series_rows, unnest(['equity_index', 'fx_rate']) AS target_name
    FROM {ingest_all_sources} WHERE market_ready GROUP BY market_id
), indicator_values AS MATERIALIZED (
    SELECT *, 0 AS loaded_at FROM {ingested_rows} WHERE market_id IN (SELECT market_id FROM ready)
), stored (market_id, target_name, stage, label) AS (
    SELECT market_id, 'equity_index', split, label FROM {equity_training_set}
    UNION ALL SELECT market_id, 'fx_rate', split, label FROM {fx_training_set}
    UNION ALL SELECT market_id, 'equity_index', 'features', NULL FROM {equity_features}
    UNION ALL SELECT market_id, 'fx_rate', 'features', NULL FROM {fx_features}
    UNION ALL SELECT market_id, 'equity_index', 'merged', NULL FROM {merge_indicators_inner}
    UNION ALL SELECT market_id, 'fx_rate', 'merged', NULL FROM {merge_indicators_outer}
)
SELECT market_id, target_name, series_rows,
       count(*) FILTER (stage = 'merged') AS merged_rows, count(*) FILTER (stage = 'features') AS feature_rows,
       count(*) FILTER (stage = 'train') AS train_rows, count(*) FILTER (stage = 'test') AS test_rows,
       sum(label) AS label_sum
FROM ready LEFT JOIN stored USING (market_id, target_name) GROUP BY ALL
