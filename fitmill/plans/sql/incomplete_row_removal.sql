-- The penguins that lack a value, with NaN shown as null.
WITH birds AS (
    SELECT penguin_id,
        CASE WHEN NOT isnan(culmen_length) THEN culmen_length END AS culmen_length,
        CASE WHEN NOT isnan(culmen_depth) THEN culmen_depth END AS culmen_depth,
        CASE WHEN NOT isnan(flipper_length) THEN flipper_length END AS flipper_length,
        CASE WHEN NOT isnan(body_mass) THEN body_mass END AS body_mass,
        species
    FROM penguins
)
SELECT *
FROM birds
WHERE culmen_length IS NULL OR culmen_depth IS NULL OR flipper_length IS NULL
    OR body_mass IS NULL OR species IS NULL
