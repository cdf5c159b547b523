-- The total of each food diary and the share of breakfast in it.
WITH diaries AS (
    SELECT row_id, list_transform(
        [calories.breakfast, calories.lunch, calories.dinner, calories.snack],
        lambda text: TRY_CAST(regexp_extract(text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
    ) AS meals
    FROM patients
    WHERE calories IS NOT NULL
)
SELECT row_id,
    CASE WHEN list_count(meals) = 4 THEN TRY_CAST(list_sum(meals) AS BIGINT) END AS total,
    meals[1] / nullif(total, 0) AS breakfast_share
FROM diaries
