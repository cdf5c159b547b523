-- Ten plain and five stratified consecutive folds of the screenings.
SELECT row_id,
    CAST(ntile(10) OVER (ORDER BY row_id) - 1 AS INTEGER) AS plain_fold,
    CASE WHEN diabetic IS NOT NULL
        THEN CAST(ntile(5) OVER (PARTITION BY diabetic ORDER BY row_id) - 1 AS INTEGER)
    END AS stratified_fold
FROM patients
