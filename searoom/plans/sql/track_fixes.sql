WITH per_second AS (
  SELECT *
  FROM valid_positions
  QUALIFY row_number() OVER (
    PARTITION BY mmsi, ts ORDER BY latitude, longitude, sog, nav_status, vessel_name, cog, heading, ship_type) = 1
), linked AS (
  SELECT *, epoch(ts) - epoch(lag(ts) OVER track) AS dt,
    lag(latitude) OVER track AS prev_lat, lag(longitude) OVER track AS prev_lon
  FROM per_second
  WINDOW track AS (PARTITION BY mmsi ORDER BY ts)
), steps AS (
  SELECT *,
    coalesce(great_circle_km(prev_lat, prev_lon, latitude, longitude) / (dt / 3600) / 1.852 > 75, false) AS jumps
  FROM linked
)
SELECT mmsi, ts, latitude, longitude, nav_status, sog, cog
FROM steps
QUALIFY NOT (jumps AND lead(jumps, 1, false) OVER (PARTITION BY mmsi ORDER BY ts))
