-- One row per run with its headline values and the history of every metric.
WITH settled AS (
    SELECT experiment, run_id, metric, step, value
    FROM run_metrics
    WHERE isfinite(value)
    QUALIFY row_number() OVER (
        PARTITION BY experiment, run_id, metric, step ORDER BY logged_at DESC, value DESC
    ) = 1
),
series AS (
    SELECT experiment, run_id, metric, list(value ORDER BY step) AS history
    FROM settled
    GROUP BY ALL
)
SELECT experiment, run_id,
    max(history[-1]) FILTER (metric = 'Accuracy') AS accuracy,
    max(history[-1]) FILTER (metric = 'Loss') AS loss,
    max(history[-1]) FILTER (metric = 'AUC') AS auc,
    max(history[-1]) FILTER (metric = 'Regularization Rate') AS regularization_rate,
    max(history[-1]) FILTER (metric = 'observations') AS observations,
    map(list(metric ORDER BY metric), list(history ORDER BY metric)) AS history
FROM series
GROUP BY experiment, run_id
