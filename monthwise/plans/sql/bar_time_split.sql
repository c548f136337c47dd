SELECT *, CASE WHEN split = 'train' AND count(*) OVER part >= 5
               THEN (ntile(5) OVER (part ORDER BY bar_ts))::INT END AS fold
FROM (
    SELECT *, row_number() OVER (history ORDER BY bar_ts) AS row_no,
           CASE WHEN 5 * row_no <= 4 * count(*) OVER history THEN 'train' ELSE 'test' END AS split
    FROM {distinct_bars} WHERE close_price IS NOT NULL WINDOW history AS (PARTITION BY ticker)
)
WINDOW part AS (PARTITION BY ticker, split)
