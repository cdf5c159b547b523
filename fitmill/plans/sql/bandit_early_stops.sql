-- The first step at which a run trails its experiment's leader by more than 0.2.
WITH settled AS (
    SELECT experiment, run_id, metric, step, value
    FROM run_metrics
    WHERE isfinite(value) AND metric = 'Accuracy'
    QUALIFY row_number() OVER (
        PARTITION BY experiment, run_id, metric, step ORDER BY logged_at DESC, value DESC
    ) = 1
),
progress AS (
    SELECT *, max(value) OVER so_far AS best, avg(value) OVER so_far AS average
    FROM settled
    WINDOW so_far AS (PARTITION BY experiment, run_id ORDER BY step)
),
flagged AS (
    SELECT *
    FROM progress
    WHERE step >= 5
    QUALIFY max(best) OVER (PARTITION BY experiment, step) - best > 0.2 + 1e-9
)
SELECT experiment, run_id, min(step) AS stop_step
FROM flagged
GROUP BY ALL
