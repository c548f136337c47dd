-- One row per market and month that any indicator has a row in, and how many of them have.
SELECT market_id, month_start,
       max(obs_value) FILTER (series_name = 'gold') AS gold,
       max(obs_value) FILTER (series_name = 'fx_reserves') AS fx_reserves,
       max(obs_value) FILTER (series_name = 'inflation') AS inflation,
       max(obs_value) FILTER (series_name = 'oil') AS oil,
       max(obs_value) FILTER (series_name = 'interest_rate') AS interest_rate,
       max(obs_value) FILTER (series_name = 'equity_index') AS equity_index,
       max(obs_value) FILTER (series_name = 'fx_rate') AS fx_rate,
       max(obs_value) FILTER (series_name = 'money_supply') AS money_supply,
       year(month_start)::INT AS cal_year, month(month_start)::INT AS cal_month,
       quarter(month_start)::INT AS cal_quarter, count(*) AS n_present
FROM {monthly_readings}
WHERE series_name IN
    ('gold', 'fx_reserves', 'inflation', 'oil', 'interest_rate', 'equity_index', 'fx_rate', 'money_supply')
GROUP BY market_id, month_start
