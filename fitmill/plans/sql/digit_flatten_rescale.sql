-- Each whole digit grid as 784 grey values from 0 to 1.
SELECT image_id, label, CASE
    WHEN len(pixels) = 28
        AND len(list_filter(pixels, lambda line: len(line) = 28 AND list_count(line) = 28)) = 28
    THEN list_transform(flatten(pixels), lambda grey: CAST(grey / 255 AS FLOAT))
END AS features
FROM digit_images
