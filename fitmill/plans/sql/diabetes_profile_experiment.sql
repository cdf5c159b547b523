-- Size, label counts, pregnancy categories and summary statistics of the screenings.
WITH measurements AS (
    SELECT metric, CASE WHEN isfinite(reading) THEN reading END AS value
    FROM patients UNPIVOT INCLUDE NULLS (reading FOR metric IN (
        plasma_glucose, diastolic_blood_pressure, triceps_thickness, serum_insulin, bmi
    ))
    UNION ALL
    SELECT unnest([
        'plasma_glucose', 'diastolic_blood_pressure', 'triceps_thickness', 'serum_insulin', 'bmi'
    ]), NULL
)
SELECT 'observations' AS metric, 'count' AS stat, CAST(count(*) AS DOUBLE) AS value
FROM patients
UNION ALL
SELECT 'Label:' || diabetic, 'count', count(*)
FROM patients WHERE diabetic IS NOT NULL GROUP BY diabetic
UNION ALL
SELECT 'pregnancy categories', CAST(row_number() OVER (ORDER BY min(row_id)) AS VARCHAR),
    pregnancies
FROM patients GROUP BY pregnancies
UNION ALL
SELECT metric, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
    unnest([
        count(value), avg(value), stddev_samp(value), min(value), quantile_cont(value, 0.25),
        median(value), quantile_cont(value, 0.75), max(value)
    ])
FROM measurements GROUP BY metric
