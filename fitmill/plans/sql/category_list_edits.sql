-- Entries, slices, reorderings and edits of each mail's labels.
WITH appended AS (
    SELECT *, list_append(categories, 'answered') AS answered FROM mails
)
SELECT message_id, categories[2] AS second_entry, categories[-1] AS last_entry,
    categories[3:5] AS middle,
    list_filter(categories, lambda label, i: len(categories) - i BETWEEN 1 AND 3) AS near_end,
    list_reverse(categories) AS reversed,
    list_sort(categories, 'ASC', 'NULLS LAST') AS ordered,
    categories[2:] AS popped,
    CASE WHEN categories IS NOT NULL THEN
        list_filter(answered, lambda label, i: i IS DISTINCT FROM list_position(answered, 'urgent'))
            || ['filed', 'closed']
    END AS edited
FROM appended
