-- The ROC curve of each two-class pass.
WITH examples AS (
    SELECT run_id, epoch, split, scores[2] AS score, label = 1 AS is_positive
    FROM logged_scores
    WHERE len(scores) = 2 AND isfinite(scores[1]) AND isfinite(scores[2]) AND label IN (0, 1)
),
levels AS (
    SELECT run_id, epoch, split, score,
        count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives
    FROM examples
    GROUP BY ALL
),
points AS (
    SELECT run_id, epoch, split, score AS threshold,
        sum(negatives) OVER falling / nullif(sum(negatives) OVER curve, 0) AS fpr,
        sum(positives) OVER falling / nullif(sum(positives) OVER curve, 0) AS tpr
    FROM levels
    WINDOW curve AS (PARTITION BY run_id, epoch, split),
        falling AS (PARTITION BY run_id, epoch, split ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
        OR positives IS DISTINCT FROM lead(positives) OVER falling
        OR negatives IS DISTINCT FROM lead(negatives) OVER falling
)
SELECT run_id, epoch, split,
    row_number() OVER (
        PARTITION BY run_id, epoch, split ORDER BY threshold DESC
    ) AS point_index,
    threshold, fpr, tpr
FROM points
UNION ALL
SELECT DISTINCT run_id, epoch, split, 0, NULL, 0 * fpr, 0 * tpr
FROM points
