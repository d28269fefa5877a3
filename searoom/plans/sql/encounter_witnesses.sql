WITH nearest_fixes AS (
  SELECT mmsi_a, mmsi_b, start_ts, f.mmsi AS witness_mmsi, f.ts AS witness_ts,
    round(great_circle_km(e.latitude, e.longitude, f.latitude, f.longitude) * 1000, 3) AS distance_m
  FROM (SELECT *, epoch(closest_ts)::BIGINT // 120 + unnest([-1, 0, 1]) AS near_slot FROM encounter_episodes) e
  JOIN track_fixes f ON epoch(f.ts)::BIGINT // 120 = near_slot AND abs(epoch(f.ts) - epoch(closest_ts)) <= 120
  WHERE f.mmsi NOT IN (mmsi_a, mmsi_b) AND distance_m <= 1852
  QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b, start_ts, f.mmsi ORDER BY distance_m, f.ts) = 1
)
SELECT mmsi_a, mmsi_b, start_ts,
  (row_number() OVER (PARTITION BY mmsi_a, mmsi_b, start_ts ORDER BY distance_m, witness_mmsi))::INT AS witness_rank,
  witness_mmsi, witness_ts, distance_m
FROM nearest_fixes
QUALIFY witness_rank <= 3
