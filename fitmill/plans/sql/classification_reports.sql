-- Precision, recall, F1 and support per class of each logged pass, with their averages.
WITH scored AS (
    SELECT *, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS predicted
    FROM logged_scores
    WHERE len(scores) >= 2 AND label BETWEEN 0 AND len(scores) - 1
        AND len(list_filter(scores, lambda score: isfinite(score))) = len(scores)
),
classes AS (
    SELECT run_id, epoch, split, label AS class_id FROM scored
    UNION
    SELECT run_id, epoch, split, predicted FROM scored
),
per_class AS (
    SELECT run_id, epoch, split, class_id,
        count(*) FILTER (label = class_id) AS support,
        count(*) FILTER (label = class_id AND predicted = class_id) AS matches,
        coalesce(matches / nullif(count(*) FILTER (predicted = class_id), 0), 0) AS precision_score,
        coalesce(matches / nullif(support, 0), 0) AS recall_score,
        bool_and(len(scores) = 2) AS is_binary
    FROM scored JOIN classes USING (run_id, epoch, split)
    GROUP BY run_id, epoch, split, class_id
),
lines AS (
    SELECT *, coalesce(
        2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0
    ) AS f1_score
    FROM per_class
)
SELECT run_id, epoch, split, CAST(class_id AS VARCHAR) AS entry,
    precision_score, recall_score, f1_score, support
FROM lines
UNION ALL
SELECT run_id, epoch, split, 'macro avg',
    avg(precision_score), avg(recall_score), avg(f1_score), CAST(sum(support) AS BIGINT)
FROM lines GROUP BY ALL
UNION ALL
SELECT run_id, epoch, split, 'weighted avg',
    sum(precision_score * support) / sum(support), sum(recall_score * support) / sum(support),
    sum(f1_score * support) / sum(support), CAST(sum(support) AS BIGINT)
FROM lines GROUP BY ALL
UNION ALL
SELECT run_id, epoch, split, 'accuracy',
    NULL, NULL, sum(matches) / sum(support), CAST(sum(support) AS BIGINT)
FROM lines GROUP BY ALL
