-- Standardised measurements and age indicators, learnt from the labelled screenings.
WITH complete AS (
    SELECT row_id, diabetic, age, [
        pregnancies, plasma_glucose, diastolic_blood_pressure, triceps_thickness, serum_insulin,
        bmi, diabetes_pedigree
    ] AS measurements
    FROM patients
    WHERE isfinite(pregnancies) AND isfinite(plasma_glucose)
        AND isfinite(diastolic_blood_pressure) AND isfinite(triceps_thickness)
        AND isfinite(serum_insulin) AND isfinite(bmi) AND isfinite(diabetes_pedigree)
        AND isfinite(age)
),
readings AS (
    SELECT *, unnest(range(7)) AS position, unnest(measurements) AS value FROM complete
),
training AS (
    SELECT position, avg(value) AS mean,
        CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS deviation
    FROM readings
    WHERE diabetic IS NOT NULL
    GROUP BY position
),
scaled AS (
    SELECT row_id, age, list((value - mean) / deviation ORDER BY position) AS measurements
    FROM readings JOIN training USING (position)
    GROUP BY ALL
),
known AS (
    SELECT list(DISTINCT age ORDER BY age) AS ages FROM complete WHERE diabetic IS NOT NULL
)
SELECT row_id,
    measurements || list_transform(ages, lambda other: CAST(other = age AS DOUBLE)) AS features
FROM scaled, known
