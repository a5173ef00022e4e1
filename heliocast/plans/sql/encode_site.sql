-- Numeric site code: GVIE -> 1, GKZ -> 2, GROZ -> 3, read as an integer.
SELECT gtp, CAST(replace(replace(replace(gtp, 'GVIE', '1'), 'GKZ', '2'), 'GROZ', '3') AS INTEGER) AS site_code
FROM sites
WHERE contains(gtp, 'GVIE') OR contains(gtp, 'GKZ') OR contains(gtp, 'GROZ')
