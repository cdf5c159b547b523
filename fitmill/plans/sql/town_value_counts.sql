-- The towns with their frequency, numbered by first appearance and by frequency.
SELECT town, count(*) AS row_count,
    row_number() OVER (ORDER BY min(sale_id)) AS first_seen_order,
    row_number() OVER (ORDER BY count(*) DESC, min(sale_id)) AS frequency_order
FROM homes
WHERE town IS NOT NULL
GROUP BY town
