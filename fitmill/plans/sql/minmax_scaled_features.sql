-- Every home feature mapped to the range from 0 to 1.
WITH scaled AS (
    SELECT sale_id, feature, coalesce(
        (value - min(value) OVER whole) / nullif(max(value) OVER whole - min(value) OVER whole, 0),
        0
    ) AS value
    FROM homes UNPIVOT (value FOR feature IN (
        house_age, transit_distance, local_convenience_stores, latitude, longitude
    ))
    WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY feature)
)
SELECT sale_id,
    max(value) FILTER (feature = 'house_age') AS house_age,
    max(value) FILTER (feature = 'transit_distance') AS transit_distance,
    max(value) FILTER (feature = 'local_convenience_stores') AS local_convenience_stores,
    max(value) FILTER (feature = 'latitude') AS latitude,
    max(value) FILTER (feature = 'longitude') AS longitude
FROM homes LEFT JOIN scaled USING (sale_id)
GROUP BY sale_id
