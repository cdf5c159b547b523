-- The version number of every registration.
WITH versions AS (
    SELECT *,
        row_number() OVER (PARTITION BY kind, name ORDER BY registered_at, record_id) AS version,
        count(*) OVER (PARTITION BY kind, name) AS last_version
    FROM registrations
)
SELECT record_id, kind, name, path, version, version = last_version AS is_latest
FROM versions
