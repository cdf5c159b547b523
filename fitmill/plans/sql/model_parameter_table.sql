-- One row per weight of every registered model.
WITH outputs AS (
    SELECT record_id, name, unnest(weights) AS line,
        CAST(generate_subscripts(weights, 1) - 1 AS INTEGER) AS output_index
    FROM registrations
    WHERE kind = 'model'
)
SELECT record_id, name, output_index,
    CAST(generate_subscripts(line, 1) - 1 AS INTEGER) AS input_index, unnest(line) AS weight
FROM outputs
