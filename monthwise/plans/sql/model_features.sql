-- The complete feature rows of a relation named merged.
SELECT * REPLACE (
    if(abs(month_sin) < 1e-9, 0, month_sin) AS month_sin,
    if(abs(month_cos) < 1e-9, 0, month_cos) AS month_cos,
    if(abs(fx_rate_diff) < 1e-9, 0, fx_rate_diff) AS fx_rate_diff,
    if(abs(real_interest) < 1e-9, 0, real_interest) AS real_interest,
    if(abs(oil_local) < 1e-9, 0, oil_local) AS oil_local,
    if(abs(equity_index_roll_mean3) < 1e-9, 0, equity_index_roll_mean3) AS equity_index_roll_mean3,
    if(abs(equity_index_roll_std3) < 1e-9, 0, equity_index_roll_std3) AS equity_index_roll_std3,
    if(abs(oil_roll_mean3) < 1e-9, 0, oil_roll_mean3) AS oil_roll_mean3,
    if(abs(oil_roll_std3) < 1e-9, 0, oil_roll_std3) AS oil_roll_std3,
    if(abs(gold_roll_mean3) < 1e-9, 0, gold_roll_mean3) AS gold_roll_mean3,
    if(abs(gold_roll_std3) < 1e-9, 0, gold_roll_std3) AS gold_roll_std3
) FROM (
    SELECT *, sin(2 * pi() * cal_month / 12) AS month_sin, cos(2 * pi() * cal_month / 12) AS month_cos,
           lag(fx_rate, 1) OVER w - lag(fx_rate, 2) OVER w AS fx_rate_diff,
           interest_rate - inflation AS real_interest, oil * fx_rate AS oil_local,
           lag(gold, 1) OVER w AS gold_lag1,
           lag(gold, 3) OVER w AS gold_lag3,
           lag(gold, 12) OVER w AS gold_lag12,
           lag(fx_reserves, 1) OVER w AS fx_reserves_lag1,
           lag(fx_reserves, 3) OVER w AS fx_reserves_lag3,
           lag(fx_reserves, 12) OVER w AS fx_reserves_lag12,
           lag(inflation, 1) OVER w AS inflation_lag1,
           lag(inflation, 3) OVER w AS inflation_lag3,
           lag(inflation, 12) OVER w AS inflation_lag12,
           lag(oil, 1) OVER w AS oil_lag1,
           lag(oil, 3) OVER w AS oil_lag3,
           lag(oil, 12) OVER w AS oil_lag12,
           lag(interest_rate, 1) OVER w AS interest_rate_lag1,
           lag(interest_rate, 3) OVER w AS interest_rate_lag3,
           lag(interest_rate, 12) OVER w AS interest_rate_lag12,
           lag(equity_index, 1) OVER w AS equity_index_lag1,
           lag(equity_index, 3) OVER w AS equity_index_lag3,
           lag(equity_index, 12) OVER w AS equity_index_lag12,
           lag(fx_rate, 1) OVER w AS fx_rate_lag1,
           lag(fx_rate, 3) OVER w AS fx_rate_lag3,
           lag(fx_rate, 12) OVER w AS fx_rate_lag12,
           lag(money_supply, 1) OVER w AS money_supply_lag1,
           lag(money_supply, 3) OVER w AS money_supply_lag3,
           lag(money_supply, 12) OVER w AS money_supply_lag12,
           if(count(equity_index) OVER past = 3, avg(equity_index) OVER past, NULL) AS equity_index_roll_mean3,
           if(count(equity_index) OVER past = 3, stddev_samp(equity_index) OVER past, NULL) AS equity_index_roll_std3,
           if(count(oil) OVER past = 3, avg(oil) OVER past, NULL) AS oil_roll_mean3,
           if(count(oil) OVER past = 3, stddev_samp(oil) OVER past, NULL) AS oil_roll_std3,
           if(count(gold) OVER past = 3, avg(gold) OVER past, NULL) AS gold_roll_mean3,
           if(count(gold) OVER past = 3, stddev_samp(gold) OVER past, NULL) AS gold_roll_std3
    FROM merged
    WINDOW w AS (PARTITION BY market_id ORDER BY month_start),
           past AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
) WHERE COLUMNS(*) IS NOT NULL
