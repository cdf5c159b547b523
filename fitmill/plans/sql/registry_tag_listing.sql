-- The tags and properties of each name's latest version and of its version 2.
WITH versions AS (
    SELECT *,
        row_number() OVER (PARTITION BY kind, name ORDER BY registered_at, record_id) AS version,
        count(*) OVER (PARTITION BY kind, name) AS last_version
    FROM registrations
),
picked AS (
    SELECT *, 'latest' AS selector FROM versions WHERE version = last_version
    UNION ALL
    SELECT *, 'pinned' FROM versions WHERE version = 2
),
entries AS (
    SELECT record_id, 'tag' AS section, unnest(map_entries(tags)) AS entry FROM registrations
    UNION ALL
    SELECT record_id, 'property', unnest(map_entries(properties)) FROM registrations
)
SELECT kind, name, selector, version, section, entry.key AS entry_key, entry.value AS entry_value
FROM picked LEFT JOIN entries USING (record_id)
