SELECT floor((longitude - 14.245) * 111.320 * cos(radians(55.225)))::BIGINT AS cell_x,
  floor((latitude - 55.225) * 110.574)::BIGINT AS cell_y,
  count(mmsi) AS n_points, count(DISTINCT mmsi) AS n_vessels,
  count(DISTINCT (mmsi, floor(epoch(ts) / 86400))) FILTER (mmsi IS NOT NULL) AS n_vessel_days,
  count(*) FILTER (mmsi IS NULL) AS n_episodes,
  100 * n_episodes / nullif(n_vessel_days, 0) AS episodes_per_100_vessel_days
FROM (
  SELECT latitude, longitude, mmsi, ts FROM moving_points
  UNION ALL SELECT latitude, longitude, NULL, NULL FROM encounter_episodes)
GROUP BY cell_x, cell_y
