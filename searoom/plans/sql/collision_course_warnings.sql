WITH states AS (
  SELECT mmsi, (floor(epoch(ts) / 60) + 1) * 60 AS t,
    sog * (1852 / 3600) * sin(radians(cog)) AS vx, sog * (1852 / 3600) * cos(radians(cog)) AS vy,
    x_km * 1000 + vx * (t - epoch(ts)) AS x, y_km * 1000 + vy * (t - epoch(ts)) AS y
  FROM moving_points JOIN space_time_cells USING (mmsi, ts)
  WHERE sog IS NOT NULL AND cog >= 0 AND cog < 360
  QUALIFY row_number() OVER (PARTITION BY mmsi, bucket_t ORDER BY ts DESC) = 1
), relative_motion AS (
  SELECT t, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, b.x - a.x AS x, b.y - a.y AS y, b.vx - a.vx AS vx, b.vy - a.vy AS vy
  FROM states a JOIN states b USING (t)
  WHERE a.mmsi < b.mmsi
)
SELECT to_timestamp(t) AS minute_ts, mmsi_a, mmsi_b, sqrt(x * x + y * y) AS range_m,
  -(x * vx + y * vy) / nullif(vx * vx + vy * vy, 0) AS tcpa_seconds,
  round(sqrt(pow(x + vx * tcpa_seconds, 2) + pow(y + vy * tcpa_seconds, 2)), 3) AS dcpa_m
FROM relative_motion
WHERE range_m <= 1852 AND tcpa_seconds > 0 AND tcpa_seconds <= 600 AND dcpa_m <= 80
