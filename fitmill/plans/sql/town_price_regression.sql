-- Prices fitted by least squares on area and town, and the R squared of that fit.
WITH centred AS (
    SELECT sale_id, price, avg(price) OVER same_town AS town_price,
        area - avg(area) OVER same_town AS extra_area
    FROM homes
    WHERE town IS NOT NULL AND isfinite(area) AND isfinite(price)
    WINDOW same_town AS (PARTITION BY town)
),
fitted AS (
    SELECT sale_id, price, town_price + extra_area * coalesce(
        sum(extra_area * (price - town_price)) OVER () / nullif(sum(extra_area ^ 2) OVER (), 0), 0
    ) AS predicted
    FROM centred
)
SELECT sale_id, predicted,
    1 - avg((price - predicted) ^ 2) OVER () / nullif(var_pop(price) OVER (), 0) AS r2
FROM fitted
