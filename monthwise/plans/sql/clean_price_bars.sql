WITH filled AS (
    SELECT *, coalesce(last_value(close_price IGNORE NULLS) OVER (history ORDER BY bar_ts),
                       last_value(close_price IGNORE NULLS) OVER (history ORDER BY bar_ts DESC)) AS filled_close
    FROM {distinct_bars} WINDOW history AS (PARTITION BY ticker)
)
SELECT filled.*,
       least(greatest(filled_close, q[1] - 1.5 * (q[2] - q[1])), q[2] + 1.5 * (q[2] - q[1])) AS clipped_close
FROM filled
JOIN (SELECT ticker, quantile_cont(filled_close, [0.25, 0.75]) AS q FROM filled GROUP BY ticker) USING (ticker)
