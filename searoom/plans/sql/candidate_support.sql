SELECT place::INT AS candidate_id, mmsi_a, mmsi_b, event_timestamp,
  points_a, before_a, after_a, avg_sog_a, points_b, before_b, after_b, avg_sog_b, supported
FROM encounter_support
WHERE place <= 100
