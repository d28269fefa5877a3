SELECT mmsi_a, mmsi_b, ts_a, ts_b, event_timestamp, time_gap_seconds, separation_m,
  points_a, before_a, after_a, avg_sog_a, points_b, before_b, after_b, avg_sog_b
FROM encounter_support
WHERE supported
