-- The first file and the number of images of each class.
SELECT split_part(path, '/', 2) AS class_name, min(path) AS first_path, count(*) AS image_count
FROM stored_files
WHERE regexp_full_match(path, 'shapes/[^/]*/[^/]*\.[pP][nN][gG]')
GROUP BY class_name
