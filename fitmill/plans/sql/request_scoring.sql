-- The reply of the registered diabetes model to each request.
WITH model AS (
    SELECT weights
    FROM registrations
    WHERE kind = 'model' AND name = 'diabetes_model' AND len(weights) = 1
        AND len(list_filter(weights, lambda line: len(line) = 9)) = 1
        AND len(list_filter(flatten(weights), lambda weight: isfinite(weight))) = 9
    ORDER BY registered_at DESC, record_id DESC
    LIMIT 1
),
bodies AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body -> '$.data' END AS data
    FROM score_requests
),
requests AS (
    SELECT request_id, json_extract(data, '$[*]') AS lines,
        coalesce(len(lines) > 0 AND len(lines) = len(list_filter(lines, lambda line:
            json_array_length(line) = 8 AND 8 = len(list_filter(
                json_extract(line, '$[*]'),
                lambda cell: json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND isfinite(TRY_CAST(cell AS DOUBLE))
            ))
        )), false) AS is_valid
    FROM bodies
),
data_rows AS (
    SELECT request_id, CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS row_index,
        CAST(unnest(lines) AS DOUBLE[]) AS features
    FROM requests
    WHERE is_valid
),
diagnoses AS (
    SELECT request_id, row_index,
        CASE WHEN weights[1][1] + list_dot_product(weights[1][2:], features) > 0
            THEN 'diabetic' ELSE 'not-diabetic' END AS class_name
    FROM data_rows, model
)
SELECT request_id, is_valid,
    '[' || string_agg('"' || class_name || '"', ', ' ORDER BY row_index) || ']' AS reply
FROM requests LEFT JOIN diagnoses USING (request_id)
GROUP BY ALL
