WITH heard AS (
  SELECT *, count(*) OVER (PARTITION BY mmsi) AS n_fixes FROM track_fixes
), simultaneous AS (
  SELECT e.mmsi, o.mmsi AS echo_of, e.n_fixes, o.n_fixes AS n_original, e.ts,
    great_circle_km(e.latitude, e.longitude, o.latitude, o.longitude) * 1000 AS offset_m
  FROM heard e JOIN heard o ON e.ts = o.ts AND e.n_fixes < o.n_fixes
)
SELECT mmsi, echo_of, n_fixes, count(*) AS n_echoes, avg(offset_m) AS mean_offset_m,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM simultaneous
WHERE offset_m <= 30
GROUP BY mmsi, echo_of, n_fixes, n_original
HAVING count(*) >= 0.75 * n_fixes
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY count(*) DESC, n_original DESC, echo_of) = 1
