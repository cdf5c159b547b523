-- Pearson's r of each home feature with the unit price, outliers cut.
WITH features AS (
    SELECT unnest([
        'transaction_date', 'house_age', 'transit_distance', 'local_convenience_stores', 'latitude',
        'longitude'
    ]) AS feature
),
pairs AS (
    SELECT feature, value, price_per_unit
    FROM homes UNPIVOT (value FOR feature IN (
        transaction_date, house_age, transit_distance, local_convenience_stores, latitude, longitude
    ))
    WHERE isfinite(value) AND isfinite(price_per_unit) AND price_per_unit < 70
)
SELECT feature, count(value) AS pair_count,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT price_per_unit) > 1
        THEN corr(value, price_per_unit) END AS correlation
FROM features LEFT JOIN pairs USING (feature)
GROUP BY feature
