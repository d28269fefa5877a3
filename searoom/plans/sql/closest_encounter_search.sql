WITH ais_reports AS (SELECT * FROM load_month)
SELECT mmsi_a, coalesce(nullif(name_a, ''), 'UNKNOWN') AS vessel_name_a,
  mmsi_b, coalesce(nullif(name_b, ''), 'UNKNOWN') AS vessel_name_b,
  strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS timestamp_utc,
  event_latitude AS latitude, event_longitude AS longitude, separation_m AS distance_meters, time_gap_seconds,
  points_a AS trajectory_points_a, points_b AS trajectory_points_b
FROM ({selected_event})
