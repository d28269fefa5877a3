WITH near AS (
  SELECT a.mmsi, a.ts, b.mmsi AS nearest_mmsi, b.ts AS nearest_ts,
    great_circle_km(a.latitude, a.longitude, b.latitude, b.longitude) * 1000 AS separation_m
  FROM (SELECT *, epoch(ts)::BIGINT // 60 + unnest([-1, 0, 1]) AS near_minute FROM moving_points) a
  JOIN moving_points b ON epoch(b.ts)::BIGINT // 60 = near_minute AND abs(epoch(b.ts) - epoch(a.ts)) <= 45
  WHERE a.mmsi != b.mmsi AND separation_m <= 500
), best AS (
  SELECT *, count(DISTINCT nearest_mmsi) OVER (PARTITION BY mmsi, ts) AS n
  FROM near
  QUALIFY row_number() OVER (
    PARTITION BY mmsi, ts
    ORDER BY round(separation_m, 3), abs(epoch(ts) - epoch(nearest_ts)), nearest_mmsi, nearest_ts) = 1
)
SELECT mmsi, ts, coalesce(n, 0) AS n_near_vessels, nearest_mmsi, nearest_ts, separation_m
FROM moving_points LEFT JOIN best USING (mmsi, ts)
