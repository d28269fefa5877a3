WITH distinct_points AS (
  SELECT *, epoch(ts) AS t
  FROM valid_positions
  QUALIFY row_number() OVER (PARTITION BY mmsi, ts, latitude, longitude ORDER BY sog, nav_status) = 1
), linked AS (
  SELECT *, t - lag(t) OVER track AS dt, lag(latitude) OVER track AS prev_lat, lag(longitude) OVER track AS prev_lon
  FROM distinct_points
  WINDOW track AS (PARTITION BY mmsi ORDER BY ts, latitude, longitude)
), points AS (
  SELECT *, great_circle_km(prev_lat, prev_lon, latitude, longitude) AS km
  FROM linked
  WHERE (sog IS NULL OR sog BETWEEN 0 AND 75) AND (dt IS NULL OR (dt > 0 AND km / (dt / 3600) / 1.852 <= 75))
    AND NOT regexp_matches(lower(coalesce(nav_status, '')), 'anchor|moored|aground|not defined')
    AND (sog >= 0.6 OR (km >= 0.04 AND dt <= 1800))
)
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS ts_a, b.ts AS ts_b, abs(a.t - b.t)::BIGINT AS time_gap_seconds,
  great_circle_km(a.latitude, a.longitude, b.latitude, b.longitude) * 1000 AS separation_m,
  (a.latitude + b.latitude) / 2 AS event_latitude,
  ((a.longitude + b.longitude) / 2 + if(abs(a.longitude - b.longitude) > 180, 360, 180)) % 360 - 180 AS event_longitude
FROM (SELECT *, floor(t / 60) + unnest([-1, 0, 1]) AS near_minute FROM points) a
JOIN points b ON floor(b.t / 60) = near_minute AND abs(b.t - a.t) <= 45
WHERE a.mmsi < b.mmsi AND separation_m <= 80
