SELECT *, great_circle_km(latitude, longitude, 55.225, 14.245) AS distance_to_center_km
FROM valid_positions
WHERE abs(latitude - 55.225) <= 92.6 / 110.574
  AND abs(longitude - 14.245) <= 92.6 / (111.320 * cos(radians(55.225)))
  AND distance_to_center_km <= 92.6
