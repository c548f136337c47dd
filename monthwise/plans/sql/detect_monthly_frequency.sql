WITH dates AS (
    SELECT *, count(obs_date) OVER (PARTITION BY source_code, last_day(obs_date)) AS in_month,
           row_number() OVER (PARTITION BY source_code ORDER BY obs_date NULLS LAST) AS place
    FROM (SELECT DISTINCT source_code, obs_date FROM agency_observations)
)
SELECT source_code, count(obs_date) AS n_dates, min(obs_date) AS first_date,
       min(obs_date) FILTER (place = 2) AS second_date, (second_date - first_date)::INT AS first_gap_days,
       coalesce(first_gap_days BETWEEN 28 AND 31, false) AS is_monthly, max(in_month) AS max_dates_per_month
FROM dates GROUP BY source_code
