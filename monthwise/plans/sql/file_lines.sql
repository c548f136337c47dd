-- The dated lines of the used files.
WITH lines AS (
    SELECT file_id, market_id, series_name, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM {file_decisions} WHERE decision = 'used')
), fields AS (
    SELECT *, trim(split_part(line, ',', 1), ' ') AS day_text, trim(split_part(line, ',', 2), ' ') AS number
    FROM lines WHERE line_no > 1
)
SELECT file_id, market_id, series_name, line_no, try_cast(day_text AS DATE) AS obs_date,
       CASE WHEN regexp_full_match(number, '[-+0-9.eE]+') AND isfinite(try_cast(number AS DOUBLE))
            THEN try_cast(number AS DOUBLE) END AS obs_value
FROM fields WHERE regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND year(try_cast(day_text AS DATE)) > 0
