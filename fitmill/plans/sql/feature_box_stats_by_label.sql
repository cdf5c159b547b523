-- Box-plot statistics of every screening feature per diagnosis.
WITH points AS (
    SELECT feature, diabetic, value
    FROM patients UNPIVOT (value FOR feature IN (
        pregnancies, plasma_glucose, diastolic_blood_pressure, triceps_thickness, serum_insulin,
        bmi, diabetes_pedigree, age
    ))
    WHERE diabetic IS NOT NULL AND isfinite(value)
),
boxes AS (
    SELECT feature, diabetic,
        quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM points
    GROUP BY ALL
),
judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS is_inside
    FROM points JOIN boxes USING (feature, diabetic)
)
SELECT feature, diabetic, count(*) AS value_count, q1, median, q3,
    least(min(value) FILTER (is_inside), q1) AS whisker_low,
    greatest(max(value) FILTER (is_inside), q3) AS whisker_high,
    count(*) FILTER (NOT is_inside) AS outlier_count
FROM judged
GROUP BY feature, diabetic, q1, median, q3
