-- The registered price model's prediction for every home.
WITH model AS (
    SELECT weights
    FROM registrations
    WHERE kind = 'model' AND name = 'real_estate_model' AND len(weights) = 1
        AND len(list_filter(weights, lambda line: len(line) = 6)) = 1
        AND len(list_filter(flatten(weights), lambda weight: isfinite(weight))) = 6
    ORDER BY registered_at DESC, record_id DESC
    LIMIT 1
),
predictions AS (
    SELECT sale_id, price_per_unit, CASE
        WHEN isfinite(house_age) AND isfinite(transit_distance)
            AND isfinite(local_convenience_stores) AND isfinite(latitude)
            AND isfinite(longitude)
        THEN weights[1][1] + weights[1][2] * house_age + weights[1][3] * transit_distance
            + weights[1][4] * local_convenience_stores + weights[1][5] * latitude
            + weights[1][6] * longitude
    END AS predicted
    FROM homes, model
)
SELECT sale_id, predicted, round_even(predicted, 2) AS rounded
FROM predictions
