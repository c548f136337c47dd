SELECT *, bool_and(status != 'failed') OVER (PARTITION BY market_id) AS market_ready
FROM (
    SELECT source_id, c.market_id, coalesce(c.series_name, source_code) AS series_name, source_kind,
           CASE WHEN source_kind NOT IN ('price', 'statistical', 'agency') THEN 'unknown_kind'
                WHEN count(obs_date) > 0 THEN 'ok' ELSE 'failed' END AS status,
           count(obs_date) AS n_rows, count(obs_date) - count(obs_value) AS n_missing,
           min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM source_catalog c LEFT JOIN {ingested_rows} USING (source_id)
    GROUP BY source_id, c.market_id, c.series_name, source_code, source_kind
)
