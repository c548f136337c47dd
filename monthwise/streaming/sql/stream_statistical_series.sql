SELECT source_code, response_id, obs_date, obs_value
FROM (
    SELECT source_code, last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM stat_responses JOIN {stat_response_check} USING (response_id, source_code)
    WHERE verdict = 'accepted' GROUP BY source_code
) JOIN {usable_observations} USING (response_id)
