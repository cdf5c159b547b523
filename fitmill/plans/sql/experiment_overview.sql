-- The runs, time span and total run time of every experiment.
WITH spans AS (
    SELECT experiment, run_id, min(logged_at) AS first_entry, max(logged_at) AS last_entry,
        bool_or(metric = 'AUC' AND isfinite(value)) AS is_finished
    FROM run_metrics
    GROUP BY ALL
)
SELECT experiment, count(*) AS runs, count(*) FILTER (is_finished) AS finished_runs,
    min(first_entry) AS first_logged_at, max(last_entry) AS last_logged_at,
    CAST(sum(date_sub('second', first_entry, last_entry)) AS BIGINT) AS run_seconds
FROM spans
GROUP BY experiment
