-- The first step at which a run is in the worst tenth of its experiment.
WITH settled AS (
    SELECT experiment, run_id, metric, step, value
    FROM run_metrics
    WHERE isfinite(value) AND metric = 'Accuracy'
    QUALIFY row_number() OVER (
        PARTITION BY experiment, run_id, metric, step ORDER BY logged_at DESC, value DESC
    ) = 1
),
flagged AS (
    SELECT *
    FROM settled
    WHERE step >= 5
    QUALIFY row_number() OVER (PARTITION BY experiment, step ORDER BY value, run_id DESC)
        <= count(*) OVER (PARTITION BY experiment, step) // 10
)
SELECT experiment, run_id, min(step) AS stop_step
FROM flagged
GROUP BY ALL
