-- Each class's AUC against the rest, by the rank-sum formula, and the mean per pass.
WITH positions AS (
    SELECT *, CAST(unnest(range(len(scores))) AS INTEGER) AS class_id
    FROM logged_scores
    WHERE len(scores) >= 3 AND label BETWEEN 0 AND len(scores) - 1
        AND len(list_filter(scores, lambda score: isfinite(score))) = len(scores)
),
examples AS (
    SELECT run_id, epoch, split, class_id, scores[class_id + 1] AS score,
        label = class_id AS is_positive
    FROM positions
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM examples
    WINDOW rising AS (PARTITION BY run_id, epoch, split, class_id ORDER BY score)
),
areas AS (
    SELECT run_id, epoch, split, class_id,
        count(*) FILTER (is_positive) AS positives,
        count(*) FILTER (NOT is_positive) AS negatives,
        (sum(middle_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked
    GROUP BY run_id, epoch, split, class_id
)
SELECT run_id, epoch, split, class_id, auc AS class_auc,
    CASE WHEN count(auc) OVER pass = count(*) OVER pass THEN avg(auc) OVER pass END AS mean_auc
FROM areas
WINDOW pass AS (PARTITION BY run_id, epoch, split)
