SELECT *, count(*) OVER (PARTITION BY market_id, fold) AS fold_size
FROM (
    SELECT market_id, month_start, row_no, (ntile(5) OVER (market ORDER BY month_start))::INT AS fold
    FROM {equity_training_set} WHERE split = 'train'
    WINDOW market AS (PARTITION BY market_id) QUALIFY count(*) OVER market >= 5
)
