-- The data rows of all valid requests, one column per feature.
WITH bodies AS (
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
)
SELECT request_id, row_index,
    features[1] AS pregnancies,
    features[2] AS plasma_glucose,
    features[3] AS diastolic_blood_pressure,
    features[4] AS triceps_thickness,
    features[5] AS serum_insulin,
    features[6] AS bmi,
    features[7] AS diabetes_pedigree,
    features[8] AS age
FROM data_rows
