WITH runs AS (
  SELECT *, count(*) FILTER (sog >= 0.6) OVER (PARTITION BY mmsi, segment_start ORDER BY ts) AS run
  FROM segmented_fixes
  WHERE sog BETWEEN 0 AND 75
), still AS (
  SELECT *, first_value(latitude) OVER in_run AS lat1, first_value(longitude) OVER in_run AS lon1
  FROM runs
  WHERE sog < 0.6
  WINDOW in_run AS (PARTITION BY mmsi, segment_start, run ORDER BY ts)
)
SELECT mmsi, min(ts) AS stop_start, max(ts) AS stop_end, count(*) AS n_fixes, lat1 AS latitude, lon1 AS longitude,
  max(great_circle_km(lat1, lon1, still.latitude, still.longitude) * 1000) AS drift_m
FROM still
GROUP BY mmsi, segment_start, run, lat1, lon1
HAVING epoch(stop_end) - epoch(stop_start) >= 600
