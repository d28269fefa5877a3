SELECT incident_id, e.start_ts IS NOT NULL AS matched, mmsi_a, mmsi_b, start_ts, min_separation_m,
  (epoch(occurred_at) - epoch(closest_ts))::BIGINT AS time_error_seconds,
  CASE WHEN i.latitude BETWEEN -90 AND 90 AND i.longitude BETWEEN -180 AND 180
    THEN great_circle_km(i.latitude, i.longitude, e.latitude, e.longitude) END AS place_error_km
FROM incident_reports i
LEFT JOIN encounter_episodes e ON coalesce(mmsi_1, mmsi_2) IN (mmsi_a, mmsi_b)
  AND coalesce(mmsi_2, mmsi_1) IN (mmsi_a, mmsi_b) AND abs(epoch(occurred_at) - epoch(closest_ts)) <= 1800
WHERE trim(lower(incident_kind), ' ') IN ('collision', 'near miss')
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY abs(time_error_seconds), mmsi_a, mmsi_b, start_ts) = 1
