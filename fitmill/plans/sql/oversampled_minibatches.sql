-- Four copies of the complete, rescaled penguins, cut into batches of 20.
SELECT penguin_id, CAST(copy AS INTEGER) AS copy_index,
    (row_number() OVER (ORDER BY copy, penguin_id) - 1) // 20 AS batch,
    [culmen_length, culmen_depth, flipper_length / 10, body_mass / 100] AS features, species
FROM penguins, range(4) AS copies(copy)
WHERE isfinite(culmen_length) AND isfinite(culmen_depth) AND isfinite(flipper_length)
    AND isfinite(body_mass) AND species IS NOT NULL
