WITH widest AS (
  SELECT p.*, epoch(ts) AS t, (SELECT max(tolerance_s) FROM search_settings) AS reach FROM moving_points p
), near AS MATERIALIZED (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.t AS t_a, b.t AS t_b,
    least(a.ts, b.ts) AS event_timestamp, abs(a.t - b.t)::BIGINT AS time_gap_seconds,
    great_circle_km(a.latitude, a.longitude, b.latitude, b.longitude) * 1000 AS separation_m
  FROM (SELECT *, floor(t / (reach + 1.0)) + unnest([-1, 0, 1]) AS near_slot FROM widest) a
  JOIN widest b ON floor(b.t / (b.reach + 1.0)) = near_slot AND abs(b.t - a.t) <= a.reach
  WHERE a.mmsi < b.mmsi AND separation_m <= (SELECT max(radius_m) FROM search_settings)
), pairs AS (
  SELECT *, row_number() OVER (
    PARTITION BY setting_id
    ORDER BY round(separation_m, 3), time_gap_seconds, event_timestamp, mmsi_a, mmsi_b, t_a, t_b) AS place
  FROM near JOIN search_settings ON separation_m <= radius_m AND time_gap_seconds <= tolerance_s
), supported_sides AS (
  SELECT setting_id, place
  FROM (SELECT *, unnest([mmsi_a, mmsi_b]) AS mmsi FROM pairs WHERE place <= max_candidates) c
  LEFT JOIN widest p ON p.mmsi = c.mmsi AND abs(p.t - least(t_a, t_b)) <= window_minutes * 60::BIGINT
  GROUP BY setting_id, place, c.mmsi, min_points, min_before, min_after
  HAVING count(p.ts) >= min_points AND count(*) FILTER (p.ts < event_timestamp) >= min_before
    AND count(*) FILTER (p.ts > event_timestamp) >= min_after
), events AS (
  SELECT setting_id, count(*) AS n_supported, min(place) AS place
  FROM (SELECT setting_id, place FROM supported_sides GROUP BY ALL HAVING count(*) = 2)
  GROUP BY ALL
)
SELECT s.setting_id,
  (SELECT count(*) FROM pairs p WHERE p.setting_id = s.setting_id) AS n_encounters,
  (SELECT count(DISTINCT (p.mmsi_a, p.mmsi_b)) FROM pairs p WHERE p.setting_id = s.setting_id) AS n_vessel_pairs,
  coalesce(n_supported, 0) AS n_supported,
  place::INT AS candidate_id, mmsi_a, mmsi_b, event_timestamp, time_gap_seconds, separation_m
FROM search_settings s LEFT JOIN (events JOIN pairs USING (setting_id, place)) USING (setting_id)
