SELECT market_id, series_name, count(*) AS n_months, count(*) - count(reading) AS n_missing,
       count(*) FILTER (reading = 0) AS n_zero,
       min(month_start) FILTER (reading IS NOT NULL) AS first_month,
       max(month_start) FILTER (reading IS NOT NULL) AS last_month, n_missing > 0 AS needs_flag
FROM {aligned_indicators} UNPIVOT INCLUDE NULLS (
    reading FOR series_name IN (gold, fx_reserves, inflation, oil, interest_rate, equity_index, fx_rate, money_supply)
)
WHERE cal_year > 2004 GROUP BY market_id, series_name
