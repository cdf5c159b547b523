-- Accuracy, and binary and macro precision and recall, per logged pass.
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
)
SELECT run_id, epoch, split,
    CAST(sum(support) AS BIGINT) AS example_count,
    sum(matches) / sum(support) AS accuracy,
    CASE WHEN bool_and(is_binary)
        THEN coalesce(max(precision_score) FILTER (class_id = 1), 0) END AS binary_precision,
    CASE WHEN bool_and(is_binary)
        THEN coalesce(max(recall_score) FILTER (class_id = 1), 0) END AS binary_recall,
    avg(precision_score) AS macro_precision,
    avg(recall_score) AS macro_recall
FROM per_class
GROUP BY ALL
