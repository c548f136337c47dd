SELECT file_id, f.market_id, file_name, decision,
       CASE WHEN decision != 'skipped' THEN f.series_name END AS series_name,
       CASE WHEN decision = 'used' THEN count(obs_date) END AS n_rows,
       CASE WHEN decision = 'used' THEN count(obs_date) - count(obs_value) END AS n_missing,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM {file_decisions} f LEFT JOIN {file_lines} USING (file_id)
GROUP BY file_id, f.market_id, file_name, decision, f.series_name
