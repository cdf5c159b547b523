-- The newest finite value of every run and metric, once the whole log has arrived.
SELECT experiment, run_id, metric, step, value, logged_at
FROM run_metrics
WHERE isfinite(value)
QUALIFY row_number() OVER (
    PARTITION BY experiment, run_id, metric ORDER BY step DESC, logged_at DESC, value DESC
) = 1
