WITH dated AS (
    SELECT source_id, obs_date, date_trunc('month', obs_date)::DATE AS month_start,
           last(obs_value ORDER BY fetched_at, obs_value) FILTER (isfinite(obs_value)) AS obs_value
    FROM source_catalog JOIN agency_observations USING (source_code)
    WHERE source_kind = 'agency' AND obs_date >= coalesce(start_date, DATE '1900-01-01')
    GROUP BY ALL
), sources AS (
    SELECT source_id, generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) AS months,
           coalesce(list(obs_date ORDER BY obs_date)[2] - min(obs_date) NOT BETWEEN 28 AND 31, true) AS resampled
    FROM dated GROUP BY source_id
), kept AS (
    SELECT source_id, obs_date, obs_value, resampled FROM dated JOIN sources USING (source_id) WHERE NOT resampled
    UNION ALL
    SELECT source_id, last_day(month_start), last(obs_value ORDER BY obs_date) FILTER (obs_value IS NOT NULL), true
    FROM (SELECT source_id, unnest(months)::DATE AS month_start FROM sources WHERE resampled)
    LEFT JOIN dated USING (source_id, month_start)
    GROUP BY source_id, month_start
)
SELECT source_id, market_id, coalesce(series_name, source_code) AS series_name, obs_date, obs_value, resampled
FROM kept JOIN source_catalog USING (source_id)
