WITH linked AS (
  SELECT *, lag(ts) OVER track AS prev_ts, lag(latitude) OVER track AS prev_lat, lag(longitude) OVER track AS prev_lon
  FROM track_fixes
  WINDOW track AS (PARTITION BY mmsi ORDER BY ts)
), steps AS (
  SELECT *, epoch(ts) - epoch(prev_ts) AS dt, great_circle_km(prev_lat, prev_lon, latitude, longitude) AS km,
    coalesce(dt > 1800 OR km / (dt / 3600) / 1.852 > 75, true) AS opens
  FROM linked
)
SELECT *, max(ts) FILTER (opens) OVER track AS segment_start, count(*) FILTER (opens) OVER track AS segment_no,
  row_number() OVER track AS fix_no
FROM steps
WINDOW track AS (PARTITION BY mmsi ORDER BY ts)
