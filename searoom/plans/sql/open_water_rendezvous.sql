WITH stops AS (
  SELECT * FROM vessel_stops
  ANTI JOIN (SELECT * FROM places_in_zones WHERE zone_kind = 'harbour') USING (latitude, longitude)
)
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.stop_start AS stop_start_a, b.stop_start AS stop_start_b,
  greatest(a.stop_start, b.stop_start) AS overlap_start,
  (epoch(least(a.stop_end, b.stop_end)) - epoch(overlap_start))::BIGINT AS overlap_seconds,
  great_circle_km(a.latitude, a.longitude, b.latitude, b.longitude) * 1000 AS distance_m
FROM stops a JOIN stops b ON a.mmsi < b.mmsi
WHERE overlap_seconds >= 1200 AND distance_m <= 500
