-- The steps that each stopping policy saves per experiment, and the best accuracy that it keeps.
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
judged AS (
    SELECT experiment, run_id, step, value,
        max(best) OVER peers - best > 0.2 + 1e-9 AS bandit,
        median(average) OVER peers - best > 1e-9 AS median,
        row_number() OVER (PARTITION BY experiment, step ORDER BY value, run_id DESC)
            <= count(*) OVER peers // 10 AS truncation
    FROM progress
    WHERE step >= 5
    WINDOW peers AS (PARTITION BY experiment, step)
),
outcomes AS (
    SELECT policy, experiment, run_id, max(step) AS last_step, arg_max(value, step) AS final,
        coalesce(max(step) - min(step) FILTER (is_flagged), 0) AS saved
    FROM judged UNPIVOT (is_flagged FOR policy IN (bandit, median, truncation))
    GROUP BY ALL
)
SELECT policy, experiment, count(*) AS runs, count(*) FILTER (saved > 0) AS stopped_runs,
    CAST(sum(last_step) AS BIGINT) AS steps, CAST(sum(saved) AS BIGINT) AS saved_steps,
    max(final) AS best_final, max(final) FILTER (saved = 0) AS best_surviving_final
FROM outcomes
GROUP BY ALL
