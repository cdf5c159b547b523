-- Box-plot statistics of the unit price per date and per number of stores, outliers cut.
WITH points AS (
    SELECT grouped_by, category, price_per_unit AS value
    FROM homes UNPIVOT (category FOR grouped_by IN (transaction_date, local_convenience_stores))
    WHERE isfinite(category) AND isfinite(price_per_unit) AND price_per_unit < 70
),
boxes AS (
    SELECT grouped_by, category,
        quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM points
    GROUP BY ALL
),
judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS is_inside
    FROM points JOIN boxes USING (grouped_by, category)
)
SELECT grouped_by, category, count(*) AS value_count, q1, median, q3,
    least(min(value) FILTER (is_inside), q1) AS whisker_low,
    greatest(max(value) FILTER (is_inside), q3) AS whisker_high,
    count(*) FILTER (NOT is_inside) AS outlier_count
FROM judged
GROUP BY grouped_by, category, q1, median, q3
