-- The ROC curve of each class against the rest, per multiclass pass.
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
levels AS (
    SELECT run_id, epoch, split, class_id, score,
        count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives
    FROM examples
    GROUP BY ALL
),
points AS (
    SELECT run_id, epoch, split, class_id, score AS threshold,
        sum(negatives) OVER falling / nullif(sum(negatives) OVER curve, 0) AS fpr,
        sum(positives) OVER falling / nullif(sum(positives) OVER curve, 0) AS tpr
    FROM levels
    WINDOW curve AS (PARTITION BY run_id, epoch, split, class_id),
        falling AS (PARTITION BY run_id, epoch, split, class_id ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
        OR positives IS DISTINCT FROM lead(positives) OVER falling
        OR negatives IS DISTINCT FROM lead(negatives) OVER falling
)
SELECT run_id, epoch, split, class_id,
    row_number() OVER (
        PARTITION BY run_id, epoch, split, class_id ORDER BY threshold DESC
    ) AS point_index,
    threshold, fpr, tpr
FROM points
UNION ALL
SELECT DISTINCT run_id, epoch, split, class_id, 0, NULL, 0 * fpr, 0 * tpr
FROM points
