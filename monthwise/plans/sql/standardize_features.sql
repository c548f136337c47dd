SELECT market_id, month_start, split,
       (COLUMNS(* EXCLUDE (market_id, month_start, split))
           - favg(COLUMNS(* EXCLUDE (market_id, month_start, split))) FILTER (split = 'train') OVER market)
       / CASE WHEN stddev_pop(COLUMNS(* EXCLUDE (market_id, month_start, split))) FILTER (split = 'train') OVER market
                   < 1e-9 THEN 1
              ELSE stddev_pop(COLUMNS(* EXCLUDE (market_id, month_start, split))) FILTER (split = 'train') OVER market
         END
FROM (
    SELECT split, features.* EXCLUDE (equity_index)
    FROM {equity_features} features JOIN {equity_training_set} USING (market_id, month_start)
)
WINDOW market AS (PARTITION BY market_id)
