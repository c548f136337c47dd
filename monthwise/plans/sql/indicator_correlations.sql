WITH months AS (FROM {monthly_readings} WHERE obs_value IS NOT NULL)
SELECT market_id, a.series_name AS series_a, b.series_name AS series_b, count(*) AS n_months,
       CASE WHEN min(a.obs_value) < max(a.obs_value) AND min(b.obs_value) < max(b.obs_value)
            THEN corr(a.obs_value, b.obs_value) END AS correlation
FROM months a JOIN months b USING (market_id, month_start) WHERE a.series_name < b.series_name GROUP BY ALL
