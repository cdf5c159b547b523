-- The new model versions for the best runs that have none yet.
WITH settled AS (
    SELECT experiment, run_id, metric, step, value
    FROM run_metrics
    WHERE isfinite(value)
    QUALIFY row_number() OVER (
        PARTITION BY experiment, run_id, metric, step ORDER BY logged_at DESC, value DESC
    ) = 1
),
finals AS (
    SELECT experiment, run_id,
        arg_max(value, step) FILTER (metric = 'AUC') AS auc,
        arg_max(value, step) FILTER (metric = 'Accuracy') AS accuracy,
        arg_max(value, step) FILTER (metric = 'Regularization Rate') AS regularization_rate
    FROM settled
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY auc DESC, run_id) AS run_rank
    FROM finals
    WHERE auc IS NOT NULL
),
existing AS (
    SELECT run_id FROM registrations WHERE kind = 'model' AND name = 'diabetes_model'
)
SELECT experiment, run_id,
    (SELECT count(*) FROM existing) + row_number() OVER (ORDER BY experiment) AS version,
    auc, accuracy
FROM ranked ANTI JOIN existing USING (run_id)
WHERE run_rank = 1
