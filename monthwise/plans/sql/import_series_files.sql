SELECT market_id, series_name, obs_date, obs_value, modified_at + to_microseconds(line_no) AS loaded_at
FROM {file_lines} JOIN series_files USING (file_id, market_id)
