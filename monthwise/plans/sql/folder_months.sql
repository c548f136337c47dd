-- Every series of every folder on a gap-free calendar.
WITH readings AS (
    SELECT market_id, series_name, date_trunc('month', obs_date)::DATE AS month_start,
           last(obs_value ORDER BY obs_date, line_no, obs_value) FILTER (obs_value IS NOT NULL) AS reading
    FROM {file_lines} GROUP BY ALL
)
SELECT market_id, series_name, last_day(month_start) AS month_end, reading
FROM (
    SELECT market_id, series_name,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM readings GROUP BY market_id, series_name
) LEFT JOIN readings USING (market_id, series_name, month_start)
