WITH distinct_points AS (
  SELECT area_id, mmsi, ts, epoch(ts) AS t, latitude, longitude, sog, nav_status
  FROM ais_reports JOIN search_areas ON ts >= start_ts AND ts < end_ts
  WHERE mmsi IS NOT NULL AND CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    THEN great_circle_km(latitude, longitude, center_lat, center_lon) <= radius_nm * 1.852 END
  QUALIFY row_number() OVER (PARTITION BY area_id, mmsi, ts, latitude, longitude ORDER BY sog, nav_status) = 1
), linked AS (
  SELECT *, t - lag(t) OVER track AS dt, lag(latitude) OVER track AS prev_lat, lag(longitude) OVER track AS prev_lon
  FROM distinct_points
  WINDOW track AS (PARTITION BY area_id, mmsi ORDER BY ts, latitude, longitude)
), points AS (
  SELECT *, great_circle_km(prev_lat, prev_lon, latitude, longitude) AS km
  FROM linked
  WHERE (sog IS NULL OR sog BETWEEN 0 AND 75) AND (dt IS NULL OR (dt > 0 AND km / (dt / 3600) / 1.852 <= 75))
    AND NOT regexp_matches(lower(coalesce(nav_status, '')), 'anchor|moored|aground|not defined')
    AND (sog >= 0.6 OR (km >= 0.04 AND dt <= 1800))
), pairs AS (
  SELECT a.area_id, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.t AS t_a, b.t AS t_b,
    least(a.ts, b.ts) AS event_timestamp, abs(a.t - b.t)::BIGINT AS time_gap_seconds,
    great_circle_km(a.latitude, a.longitude, b.latitude, b.longitude) * 1000 AS separation_m
  FROM (SELECT *, floor(t / 60) + unnest([-1, 0, 1]) AS near_minute FROM points) a
  JOIN points b ON floor(b.t / 60) = near_minute AND abs(b.t - a.t) <= 45
  WHERE a.area_id = b.area_id AND a.mmsi < b.mmsi AND separation_m <= 80
), candidates AS (
  SELECT *, row_number() OVER (
    PARTITION BY area_id
    ORDER BY round(separation_m, 3), time_gap_seconds, event_timestamp, mmsi_a, mmsi_b, t_a, t_b) AS place
  FROM pairs
  QUALIFY place <= 100
), supported_sides AS (
  SELECT c.area_id, c.place
  FROM candidates c JOIN points p ON p.area_id = c.area_id
  WHERE p.mmsi IN (c.mmsi_a, c.mmsi_b) AND abs(p.t - least(t_a, t_b)) <= 600
  GROUP BY c.area_id, c.place, p.mmsi
  HAVING count(*) >= 4 AND bool_or(p.ts < event_timestamp) AND bool_or(p.ts > event_timestamp)
), events AS (
  SELECT area_id, min(place) AS place
  FROM (SELECT area_id, place FROM supported_sides GROUP BY ALL HAVING count(*) = 2)
  GROUP BY ALL
)
SELECT s.area_id,
  (SELECT count(*) FROM points p WHERE p.area_id = s.area_id) AS n_moving_points,
  (SELECT count(*) FROM pairs p WHERE p.area_id = s.area_id) AS n_encounters,
  place::INT AS candidate_id, mmsi_a, mmsi_b, event_timestamp, time_gap_seconds, separation_m
FROM search_areas s LEFT JOIN (events JOIN candidates USING (area_id, place)) USING (area_id)
