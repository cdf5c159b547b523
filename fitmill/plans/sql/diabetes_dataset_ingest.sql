-- The good records of the screening CSV files, matched to columns by header name.
WITH files AS (
    SELECT path, list_filter(
        regexp_extract_all(ltrim(decode(content), chr(65279)), '(?:"[^"]*"|[^\r\n])+'),
        lambda record: trim(record) <> ''
    ) AS records
    FROM stored_files
    WHERE regexp_full_match(path, 'diabetes-data/(archive/)?[^/]*\.csv')
),
tables AS (
    SELECT path, list_transform(records, lambda record: list_transform(
        regexp_extract_all(',' || record, ',((?:"[^"]*"|[^,])*)', 1),
        lambda field: trim(field, ' "')
    )) AS lines
    FROM files
),
records AS (
    SELECT path, lines[1] AS header, unnest(lines[2:]) AS fields FROM tables
),
matched AS (
    SELECT path, list_transform(list_transform([
        'PatientID', 'Pregnancies', 'PlasmaGlucose', 'DiastolicBloodPressure', 'TricepsThickness',
        'SerumInsulin', 'BMI', 'DiabetesPedigree', 'Age', 'Diabetic'
    ], lambda name: fields[list_position(header, name)]),
        lambda text: CASE WHEN text NOT IN ('', 'NA', 'NaN', 'null') THEN text END
    ) AS texts
    FROM records
    WHERE len(fields) = len(header)
)
SELECT path,
    CAST(texts[1] AS BIGINT) AS patient_id,
    CAST(texts[2] AS BIGINT) AS pregnancies,
    CAST(texts[3] AS BIGINT) AS plasma_glucose,
    CAST(texts[4] AS BIGINT) AS diastolic_blood_pressure,
    CAST(texts[5] AS BIGINT) AS triceps_thickness,
    CAST(texts[6] AS BIGINT) AS serum_insulin,
    CAST(texts[7] AS DOUBLE) AS bmi,
    CAST(texts[8] AS DOUBLE) AS diabetes_pedigree,
    CAST(texts[9] AS BIGINT) AS age,
    CAST(texts[10] AS INTEGER) AS diabetic
FROM matched
WHERE list_bool_and(list_transform(texts, lambda text, position: text IS NULL OR coalesce(CASE
    WHEN position IN (7, 8)
        THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(text AS DOUBLE))
    WHEN position = 10
        THEN regexp_full_match(text, '[+-]?\d+') AND TRY_CAST(text AS INTEGER) IS NOT NULL
    ELSE regexp_full_match(text, '[+-]?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
END, false)))
