-- Nulls and NaNs per column of the training tables.
SELECT 'patients' AS table_name, column_name, missing_count,
    (SELECT count(*) FROM patients) AS row_count
FROM (
    UNPIVOT (SELECT count(CASE WHEN COLUMNS(*) IS NULL
        OR typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan' THEN 1 END)
        FROM patients)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
UNION ALL
SELECT 'penguins' AS table_name, column_name, missing_count,
    (SELECT count(*) FROM penguins) AS row_count
FROM (
    UNPIVOT (SELECT count(CASE WHEN COLUMNS(*) IS NULL
        OR typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan' THEN 1 END)
        FROM penguins)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
UNION ALL
SELECT 'wines' AS table_name, column_name, missing_count,
    (SELECT count(*) FROM wines) AS row_count
FROM (
    UNPIVOT (SELECT count(CASE WHEN COLUMNS(*) IS NULL
        OR typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan' THEN 1 END)
        FROM wines)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
UNION ALL
SELECT 'homes' AS table_name, column_name, missing_count,
    (SELECT count(*) FROM homes) AS row_count
FROM (
    UNPIVOT (SELECT count(CASE WHEN COLUMNS(*) IS NULL
        OR typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan' THEN 1 END)
        FROM homes)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
