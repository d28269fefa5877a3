WITH legs AS (
  SELECT mmsi, epoch(ts)::BIGINT AS t0, latitude, longitude, (epoch(lead(ts) OVER track) - epoch(ts))::BIGINT AS dt,
    lead(latitude) OVER track - latitude AS north, lead(longitude) OVER track - longitude AS east
  FROM moving_points
  WINDOW track AS (PARTITION BY mmsi ORDER BY ts)
), seconds AS MATERIALIZED (
  SELECT mmsi, t0 + step AS t,
    if(step = 0, latitude, latitude + north * (step / dt)) AS lat,
    if(step = 0, longitude, longitude + east * (step / dt)) AS lon
  FROM (SELECT *, unnest(range(if(dt <= 180, dt, 1))) AS step FROM legs)
), near AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, to_timestamp(t) AS ts,
    round(great_circle_km(a.lat, a.lon, b.lat, b.lon) * 1000, 3) AS metres
  FROM seconds a JOIN seconds b USING (t)
  WHERE a.mmsi < b.mmsi AND metres <= 80
)
SELECT mmsi_a, mmsi_b, (ts AT TIME ZONE 'UTC')::DATE AS event_date, first(ts ORDER BY metres, ts) AS closest_ts,
  min(metres) AS min_distance_m, count(*) AS seconds_within
FROM near
GROUP BY ALL
