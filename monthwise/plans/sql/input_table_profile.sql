SELECT 'markets' AS table_name, * FROM (WITH profiled AS (FROM markets) FROM {column_profile})
UNION ALL
SELECT 'source_catalog' AS table_name, * FROM (WITH profiled AS (FROM source_catalog) FROM {column_profile})
UNION ALL
SELECT 'price_bars' AS table_name, * FROM (WITH profiled AS (FROM price_bars) FROM {column_profile})
UNION ALL
SELECT 'stat_responses' AS table_name, * FROM (WITH profiled AS (FROM stat_responses) FROM {column_profile})
UNION ALL
SELECT 'agency_observations' AS table_name, * FROM (WITH profiled AS (FROM agency_observations) FROM {column_profile})
UNION ALL
SELECT 'indicator_values' AS table_name, * FROM (WITH profiled AS (FROM indicator_values) FROM {column_profile})
UNION ALL
SELECT 'series_files' AS table_name, * FROM (WITH profiled AS (FROM series_files) FROM {column_profile})
UNION ALL
SELECT 'forecast_lines' AS table_name, * FROM (WITH profiled AS (FROM forecast_lines) FROM {column_profile})
UNION ALL
SELECT 'saved_models' AS table_name, * FROM (WITH profiled AS (FROM saved_models) FROM {column_profile})
UNION ALL
SELECT 'linked_indicator_values' AS table_name, *
FROM (WITH profiled AS (FROM linked_indicator_values) FROM {column_profile})
