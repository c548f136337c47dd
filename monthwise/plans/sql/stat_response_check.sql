SELECT response_id, source_code,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN coalesce(series_type, '') NOT IN ('OBJECT', 'ARRAY') THEN 'bad_structure'
            WHEN count(obs_date) = 0 THEN 'no_records'
            WHEN count(obs_date) < 12 THEN 'too_short'
            ELSE 'accepted' END AS verdict,
       count(obs_date) AS n_usable, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM (
    SELECT *, CASE WHEN json_valid(body_json) THEN body_json END AS body,
           json_type(body, '$.CompactData.DataSet.Series') AS series_type
    FROM stat_responses
) LEFT JOIN {usable_observations} USING (response_id)
GROUP BY response_id, source_code, http_status, series_type
