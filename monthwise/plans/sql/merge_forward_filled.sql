SELECT market_id, month_start,
       last_value(gold IGNORE NULLS) OVER w AS gold,
       last_value(fx_reserves IGNORE NULLS) OVER w AS fx_reserves,
       last_value(inflation IGNORE NULLS) OVER w AS inflation,
       last_value(oil IGNORE NULLS) OVER w AS oil,
       last_value(interest_rate IGNORE NULLS) OVER w AS interest_rate,
       last_value(equity_index IGNORE NULLS) OVER w AS equity_index,
       last_value(fx_rate IGNORE NULLS) OVER w AS fx_rate,
       last_value(money_supply IGNORE NULLS) OVER w AS money_supply,
       p.gold IS NULL AS gold_was_null,
       p.fx_reserves IS NULL AS fx_reserves_was_null,
       p.inflation IS NULL AS inflation_was_null,
       p.oil IS NULL AS oil_was_null,
       p.interest_rate IS NULL AS interest_rate_was_null,
       p.equity_index IS NULL AS equity_index_was_null,
       p.fx_rate IS NULL AS fx_rate_was_null,
       p.money_supply IS NULL AS money_supply_was_null
FROM {aligned_indicators} p
WINDOW w AS (PARTITION BY market_id ORDER BY month_start)
QUALIFY cal_year > 2004
