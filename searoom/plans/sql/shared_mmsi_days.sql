WITH linked AS (
  SELECT *, epoch(ts) - epoch(lag(ts) OVER track) AS dt,
    lag(latitude) OVER track AS prev_lat, lag(longitude) OVER track AS prev_lon
  FROM (SELECT DISTINCT mmsi, ts, latitude, longitude FROM valid_positions)
  WINDOW track AS (PARTITION BY mmsi ORDER BY ts, latitude, longitude)
), steps AS (
  SELECT *, great_circle_km(prev_lat, prev_lon, latitude, longitude) AS km,
    km > 5 AND (dt = 0 OR km / (dt / 3600) / 1.852 > 75) AS flips
  FROM linked
)
SELECT mmsi, (ts AT TIME ZONE 'UTC')::DATE AS report_date, count(*) AS n_points,
  count(*) FILTER (flips) AS n_flips, max(km) FILTER (flips) AS max_flip_km
FROM steps
GROUP BY mmsi, report_date
HAVING n_flips >= 10 AND 5 * n_flips >= n_points
