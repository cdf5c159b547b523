-- The area under the ROC curve of each two-class pass, by the rank-sum formula.
WITH examples AS (
    SELECT run_id, epoch, split, scores[2] AS score, label = 1 AS is_positive
    FROM logged_scores
    WHERE len(scores) = 2 AND isfinite(scores[1]) AND isfinite(scores[2]) AND label IN (0, 1)
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM examples
    WINDOW rising AS (PARTITION BY run_id, epoch, split ORDER BY score)
),
areas AS (
    SELECT run_id, epoch, split,
        count(*) FILTER (is_positive) AS positives,
        count(*) FILTER (NOT is_positive) AS negatives,
        (sum(middle_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked
    GROUP BY run_id, epoch, split
)
SELECT * FROM areas
