-- The first five penguins and those at positions 47 to 149.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY penguin_id) - 1 AS row_index, * FROM penguins
)
SELECT row_index, CASE WHEN row_index < 5 THEN 'head' ELSE 'range' END AS section,
    penguin_id, culmen_length, culmen_depth, flipper_length, body_mass, species,
    CASE species WHEN 0 THEN 'Amelie' WHEN 1 THEN 'Gentoo' WHEN 2 THEN 'Chinstrap' END
        AS species_name
FROM numbered
WHERE row_index < 5 OR row_index BETWEEN 47 AND 149
