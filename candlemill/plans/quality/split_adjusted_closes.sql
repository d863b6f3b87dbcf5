-- Uses: day_closes
SELECT *, close * coalesce(product(split_factor) OVER later, 1) AS adjusted_close
FROM (
    SELECT ticker, bar_day, close,
           coalesce([f FOR f IN [1 / 10, 1 / 5, 1 / 4, 1 / 3, 1 / 2, 2, 3, 4, 5, 10]
                     IF close / previous_close / f > 0.95 AND close / previous_close / f < 1.05][1], 1) AS split_factor
    FROM day_closes
)
WINDOW later AS (PARTITION BY ticker ORDER BY bar_day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
