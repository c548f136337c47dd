WITH schemes AS (
    SELECT market_id, list(month_start ORDER BY month_start) AS months, unnest([3, 5]) AS n_folds
    FROM {equity_training_set} WHERE split = 'train' GROUP BY market_id
), folds AS (
    SELECT *, unnest(generate_series(1, n_folds))::INT AS fold, len(months) // (n_folds + 1) AS n_held FROM schemes
)
SELECT market_id, n_folds, fold, len(months) - (n_folds - fold + 1) * n_held AS n_fit, n_held,
       months[1] AS fit_start, months[n_fit] AS fit_end,
       months[n_fit + 1] AS held_start, months[n_fit + n_held] AS held_end
FROM folds WHERE n_held > 0
