-- The registered penguin model's probabilities and class for every penguin.
WITH model AS (
    SELECT weights
    FROM registrations
    WHERE kind = 'model' AND name = 'penguin_model' AND len(weights) = 3
        AND len(list_filter(weights, lambda line: len(line) = 5)) = 3
        AND len(list_filter(flatten(weights), lambda weight: isfinite(weight))) = 15
    ORDER BY registered_at DESC, record_id DESC
    LIMIT 1
),
scored AS (
    SELECT penguin_id, CASE
        WHEN isfinite(culmen_length) AND isfinite(culmen_depth) AND isfinite(flipper_length)
            AND isfinite(body_mass)
        THEN list_transform(weights, lambda w: w[1] + w[2] * culmen_length + w[3] * culmen_depth
            + w[4] * flipper_length + w[5] * body_mass)
    END AS scores
    FROM penguins, model
),
shifted AS (
    SELECT *, list_transform(scores, lambda score: score - list_max(scores)) AS gaps FROM scored
),
normalised AS (
    SELECT *, ln(list_sum(list_transform(gaps, lambda gap: exp(gap)))) AS log_total FROM shifted
)
SELECT penguin_id,
    list_transform(gaps, lambda gap: exp(gap - log_total)) AS probabilities,
    list_transform(gaps, lambda gap: gap - log_total) AS log_probabilities,
    CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS predicted,
    ['Amelie', 'Gentoo', 'Chinstrap'][predicted + 1] AS species_name
FROM normalised
