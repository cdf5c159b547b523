-- The files of three datasets that are defined by path patterns.
WITH datasets(dataset, pattern) AS (
    VALUES ('diabetes files', 'diabetes-data/[^/]*\.csv'),
        ('batch-data', '(?s)batch-data/.*'),
        ('img_files', 'shapes/[^/]*/[^/]*\.(jpg|png)')
)
SELECT dataset, path, string_split(path, '/')[-1] AS file_name, octet_length(content) AS size_bytes
FROM stored_files JOIN datasets ON regexp_full_match(path, pattern)
