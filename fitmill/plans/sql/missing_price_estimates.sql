-- Least-squares estimates, from area and town, for the homes without a price.
WITH towns AS (
    SELECT town, avg(area) AS mean_area, avg(price) AS mean_price, coalesce(
        sum(regr_sxy(price, area)) OVER () / nullif(sum(regr_sxx(price, area)) OVER (), 0), 0
    ) AS slope
    FROM homes
    WHERE town IS NOT NULL AND isfinite(area) AND isfinite(price)
    GROUP BY town
)
SELECT sale_id, town, area, mean_price + slope * (area - mean_area) AS predicted
FROM homes LEFT JOIN towns USING (town)
WHERE town IS NOT NULL AND isfinite(area) AND isfinite(price) IS NOT TRUE
