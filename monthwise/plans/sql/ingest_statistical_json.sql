SELECT source_id, market_id, coalesce(series_name, source_code) AS series_name, obs_date, obs_value
FROM source_catalog JOIN {stream_statistical_series} USING (source_code)
WHERE source_kind = 'statistical'
