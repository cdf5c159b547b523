-- Histograms of the unit price in 100 bins, before and after cutting outliers.
WITH prices AS (
    SELECT 'all' AS stage, price_per_unit AS value FROM homes WHERE isfinite(price_per_unit)
    UNION ALL
    SELECT 'below_70', price_per_unit FROM homes
    WHERE isfinite(price_per_unit) AND price_per_unit < 70
),
ranges AS (
    SELECT stage, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
        min(value) - margin AS low, max(value) + margin AS high,
        avg(value) AS mean, median(value) AS median
    FROM prices
    GROUP BY stage
),
bins AS (
    SELECT stage, CAST(i AS INTEGER) AS bin, low + i * ((high - low) / 100) AS lower_edge,
        CASE WHEN i = 99 THEN high ELSE low + (i + 1) * ((high - low) / 100) END AS upper_edge,
        mean, median
    FROM ranges, range(100) AS numbers(i)
)
SELECT bins.stage, bin, lower_edge, upper_edge, count(value) AS row_count, mean, median
FROM bins LEFT JOIN prices
    ON prices.stage = bins.stage AND value >= lower_edge AND (value < upper_edge OR bin = 99)
GROUP BY ALL
