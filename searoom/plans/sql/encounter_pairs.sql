SELECT a.mmsi AS mmsi_a, a.vessel_name AS name_a, b.mmsi AS mmsi_b, b.vessel_name AS name_b,
  least(a.ts, b.ts) AS event_timestamp,
  (a.latitude + b.latitude) / 2 AS event_latitude, (a.longitude + b.longitude) / 2 AS event_longitude,
  a.ts AS ts_a, b.ts AS ts_b, abs(epoch(a.ts) - epoch(b.ts))::BIGINT AS time_gap_seconds,
  great_circle_km(a.latitude, a.longitude, b.latitude, b.longitude) * 1000 AS separation_m,
  a.latitude AS lat_a, a.longitude AS lon_a, b.latitude AS lat_b, b.longitude AS lon_b,
  a.sog AS sog_a, b.sog AS sog_b, a.cog AS cog_a, b.cog AS cog_b
FROM (SELECT *, epoch(ts)::BIGINT // 60 + unnest([-1, 0, 1]) AS near_minute FROM moving_points) a
JOIN moving_points b ON epoch(b.ts)::BIGINT // 60 = near_minute AND abs(epoch(b.ts) - epoch(a.ts)) <= 45
WHERE a.mmsi < b.mmsi AND separation_m <= 80
