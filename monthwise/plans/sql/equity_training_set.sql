SELECT market_id, month_start, row_no, CASE WHEN 5 * row_no <= 4 * n THEN 'train' ELSE 'test' END AS split,
       equity_index AS label
FROM (
    SELECT *, (row_number() OVER (market ORDER BY month_start))::INT AS row_no, count(*) OVER market AS n
    FROM {equity_features} WINDOW market AS (PARTITION BY market_id)
) WHERE n > 1
