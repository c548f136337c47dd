SELECT market_id, target_name, model_name, forecast_date, line_no,
       CASE WHEN isfinite(actual) THEN actual END AS actual,
       CASE WHEN isfinite(predicted) THEN predicted END AS predicted
FROM (
    SELECT *, trim(date_text, ' ') AS day_text,
           CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
                THEN try_strptime(day_text, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS forecast_date
    FROM forecast_lines
) WHERE year(forecast_date) > 0
QUALIFY row_number() OVER (PARTITION BY market_id, target_name, model_name, forecast_date ORDER BY line_no DESC) = 1
