-- The files of two new versions of each of two datasets, numbered after the registered ones.
WITH definitions(name, step, pattern) AS (
    VALUES ('img_files', 1, 'shapes/[^/]*/[^/]*\.jpg'),
        ('img_files', 2, 'shapes/[^/]*/[^/]*\.(jpg|png)'),
        ('diabetes file dataset', 1, 'diabetes-data/[^/]*\.csv'),
        ('diabetes file dataset', 2, 'diabetes-data/(archive/)?[^/]*\.csv')
)
SELECT name,
    step + (SELECT count(*) FROM registrations r WHERE kind = 'dataset' AND r.name = d.name)
        AS version,
    step = 2 AS is_latest, path, octet_length(content) AS size_bytes
FROM stored_files JOIN definitions d ON regexp_full_match(path, pattern)
