WITH plane AS (
  SELECT mmsi, ts, latitude, longitude, (longitude - 14.245) * 111.320 * cos(radians(55.225)) / 10 AS x1,
    (latitude - 55.225) * 110.574 / 10 AS y1
  FROM track_diagnostics
), steps AS (
  SELECT *, lag(x1) OVER track AS x0, lag(y1) OVER track AS y0
  FROM plane WINDOW track AS (PARTITION BY mmsi ORDER BY ts, latitude, longitude)
), clipped AS (
  SELECT cell_x, cell_y, dt_prev, step_km, least(0.5, 0.08 / nullif(step_km, 0), 45 / dt_prev) AS in_sight,
    (cell_x - x0) / nullif(x1 - x0, 0) AS west, (cell_x + 1 - x0) / nullif(x1 - x0, 0) AS east,
    (cell_y - y0) / nullif(y1 - y0, 0) AS south, (cell_y + 1 - y0) / nullif(y1 - y0, 0) AS north,
    greatest(0, least(west, east), least(south, north)) AS enters,
    least(1, greatest(west, east), greatest(south, north)) AS leaves
  FROM moving_points JOIN steps USING (mmsi, ts, latitude, longitude),
    generate_series(floor(least(x0, x1))::BIGINT, floor(greatest(x0, x1))::BIGINT) AS xs (cell_x),
    generate_series(floor(least(y0, y1))::BIGINT, floor(greatest(y0, y1))::BIGINT) AS ys (cell_y)
  WHERE dt_prev IS NOT NULL
)
SELECT cell_x, cell_y, count(*) AS n_steps, avg(dt_prev) AS mean_interval_s,
  sum(step_km * (leaves - enters)) AS sailed_km,
  sailed_km - sum(step_km * greatest(0, least(leaves, 1 - in_sight) - greatest(enters, in_sight))) AS watched_km,
  watched_km / nullif(sailed_km, 0) AS watched_share
FROM clipped
WHERE enters < leaves
GROUP BY cell_x, cell_y
