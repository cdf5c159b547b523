-- Mean batch loss and accuracy per logged pass.
WITH scored AS (
    SELECT *, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS predicted
    FROM logged_scores
    WHERE len(scores) >= 2 AND label BETWEEN 0 AND len(scores) - 1
        AND len(list_filter(scores, lambda score: isfinite(score))) = len(scores)
),
batches AS (
    SELECT run_id, epoch, split, batch, count(*) AS examples,
        avg(-ln(greatest(scores[label + 1], 1e-15))) AS loss,
        count(*) FILTER (label = predicted) AS matches
    FROM scored
    GROUP BY ALL
)
SELECT run_id, epoch, split, CAST(sum(examples) AS BIGINT) AS example_count,
    count(*) AS batch_count, avg(loss) AS loss, sum(matches) / sum(examples) AS accuracy
FROM batches
GROUP BY ALL
