-- Every wine's measures, standardised by the statistics of the labelled wines.
WITH readings AS (
    SELECT wine_id, variety, unnest(range(13)) AS position, unnest([
        alcohol, malic_acid, ash, alcalinity, magnesium, phenols, flavanoids, nonflavanoids,
        proanthocyanins, color_intensity, hue, od280_315, proline
    ]) AS value
    FROM wines
),
training AS (
    SELECT position, avg(value) AS mean,
        CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS deviation
    FROM readings
    WHERE variety IS NOT NULL AND isfinite(value)
    GROUP BY position
)
SELECT wine_id,
    list(CASE WHEN isfinite(value) THEN (value - mean) / deviation END ORDER BY position) AS scaled
FROM readings LEFT JOIN training USING (position)
GROUP BY wine_id
