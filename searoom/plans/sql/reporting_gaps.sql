WITH per_second AS (
  SELECT * FROM valid_positions QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY latitude, longitude) = 1
), linked AS (
  SELECT *, lead(ts) OVER track AS next_ts,
    lead(latitude) OVER track AS next_lat, lead(longitude) OVER track AS next_lon
  FROM per_second
  WINDOW track AS (PARTITION BY mmsi ORDER BY ts)
)
SELECT mmsi, ts AS gap_start, next_ts AS gap_end,
  (epoch(coalesce(next_ts, TIMESTAMPTZ '2022-01-01 00:00:00+00')) - epoch(ts))::BIGINT AS gap_seconds,
  latitude, longitude, great_circle_km(latitude, longitude, next_lat, next_lon) AS distance_km
FROM linked
WHERE gap_seconds > 1800
