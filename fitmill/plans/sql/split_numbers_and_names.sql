-- Each mail's labels as sorted integers and sorted names.
WITH labels AS (
    SELECT message_id, label,
        CASE WHEN regexp_full_match(label, '\d+') THEN TRY_CAST(label AS BIGINT) END AS number
    FROM (SELECT message_id, unnest(categories) AS label FROM mails)
)
SELECT message_id,
    coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS numbers,
    coalesce(list(label ORDER BY label) FILTER (number IS NULL AND label IS NOT NULL), []) AS names
FROM mails LEFT JOIN labels USING (message_id)
GROUP BY message_id
