-- Counts of actual against predicted classes per logged pass, zeros included.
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
cells AS (
    SELECT run_id, epoch, split, a.class_id AS label, b.class_id AS predicted
    FROM classes AS a JOIN classes AS b USING (run_id, epoch, split)
)
SELECT run_id, epoch, split, label AS actual, predicted, count(example_id) AS example_count
FROM cells LEFT JOIN scored USING (run_id, epoch, split, label, predicted)
GROUP BY ALL
