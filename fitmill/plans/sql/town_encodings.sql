-- Each home's town as a sorted code and as dummies without the first town.
WITH known AS (
    SELECT coalesce(list(DISTINCT town ORDER BY town), []) AS towns
    FROM homes
    WHERE town IS NOT NULL
)
SELECT sale_id, town, CAST(list_position(towns, town) - 1 AS INTEGER) AS town_code,
    list_transform(towns[2:], lambda other: CASE WHEN other = town THEN 1 ELSE 0 END) AS dummies
FROM homes, known
