-- Capacity in kW of sites whose code contains a covered family.
SELECT gtp, def_power * 1000 AS def_power
FROM sites
WHERE contains(gtp, 'GVIE') OR contains(gtp, 'GKZ') OR contains(gtp, 'GROZ')
