-- The observations with a valid period and a finite value, of every answered response.
WITH bodies AS (
    SELECT response_id,
           json_extract(CASE WHEN json_valid(body_json) THEN body_json END, '$.CompactData.DataSet.Series') AS node
    FROM stat_responses WHERE http_status = 200
), series AS (
    SELECT response_id, json_extract(
        unnest(CASE json_type(node) WHEN 'ARRAY' THEN json_extract(node, '$[*]') ELSE [node] END), '$.Obs'
    ) AS entries
    FROM bodies
), observations AS (
    SELECT response_id,
           unnest(CASE json_type(entries) WHEN 'ARRAY' THEN json_extract(entries, '$[*]') ELSE [entries] END) AS entry
    FROM series
), texts AS (
    SELECT response_id, json_extract_string(entry, '$."@TIME_PERIOD"') AS period,
           json_extract_string(entry, '$."@OBS_VALUE"') AS number
    FROM observations
)
SELECT response_id, try_cast(left(period || '-01-01', 10) AS DATE) AS obs_date,
       try_cast(number AS DOUBLE) AS obs_value
FROM texts
WHERE regexp_full_match(period, '\d{4}(-(0[1-9]|1[0-2]))?') AND period NOT LIKE '0000%'
  AND regexp_full_match(number, '[-+0-9.eE]+') AND isfinite(try_cast(number AS DOUBLE))
