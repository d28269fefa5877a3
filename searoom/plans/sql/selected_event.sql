SELECT place::INT AS candidate_id, * EXCLUDE (place, supported)
FROM encounter_support
WHERE place <= 100 AND supported
ORDER BY place
LIMIT 1
