-- The places of fixes and of episodes, each with the zones whose outline it lies on or that wind about it.
WITH places AS (
  SELECT latitude, longitude FROM track_fixes UNION SELECT latitude, longitude FROM encounter_episodes
), abreast AS (
  SELECT *, (lon2 - lon1) * (latitude - lat1) - (lat2 - lat1) * (longitude - lon1) AS leftward
  FROM places JOIN zone_edges ON latitude BETWEEN least(lat1, lat2) AND greatest(lat1, lat2)
)
SELECT latitude, longitude, zone_id, zone_kind
FROM abreast
GROUP BY ALL
HAVING bool_or(leftward = 0 AND longitude BETWEEN least(lon1, lon2) AND greatest(lon1, lon2))
  OR count(*) FILTER (lat2 > latitude AND leftward > 0) != count(*) FILTER (lat1 > latitude AND leftward < 0)
