WITH ais_reports AS (SELECT * FROM on_time_reports)
SELECT place::INT AS candidate_id, mmsi_a, mmsi_b, event_timestamp, time_gap_seconds, separation_m,
  points_a, points_b, supported, supported AND place = min(place) FILTER (supported) OVER () AS selected
FROM ({encounter_support})
WHERE place <= 100
