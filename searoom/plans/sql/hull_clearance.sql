WITH points AS (
  SELECT mmsi, ts, x_km * 1000 AS x, y_km * 1000 AS y,
    radians(CASE WHEN heading >= 0 AND heading < 360 THEN heading WHEN cog >= 0 AND cog < 360 THEN cog END) AS bow
  FROM moving_points JOIN space_time_cells USING (mmsi, ts)
  SEMI JOIN (SELECT unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([ts_a, ts_b]) AS ts FROM encounter_pairs) USING (mmsi, ts)
), hulls AS (
  SELECT p.*, hull.*
  FROM points p JOIN static_reports s ON s.mmsi = p.mmsi AND s.ts <= p.ts
  WHERE hull.to_bow >= 0 AND hull.to_stern >= 0 AND hull.to_port >= 0 AND hull.to_starboard >= 0
    AND hull.to_bow + hull.to_stern > 0 AND hull.to_port + hull.to_starboard > 0
  QUALIFY row_number() OVER (PARTITION BY p.mmsi, p.ts ORDER BY s.ts DESC, message_id DESC) = 1
), corners AS (
  -- Anticlockwise, so that the inside of a hull lies to the left of each of its edges.
  SELECT mmsi, ts, n, x + ahead * sin(bow) + abeam * cos(bow) AS x, y + ahead * cos(bow) - abeam * sin(bow) AS y
  FROM (
    SELECT *, unnest([0, 1, 2, 3]) AS n, unnest([to_bow, to_bow, -to_stern, -to_stern]) AS ahead,
      unnest([to_starboard, -to_port, -to_port, to_starboard]) AS abeam
    FROM hulls WHERE bow IS NOT NULL)
), edges AS (
  SELECT p.*, q.x - p.x AS dx, q.y - p.y AS dy
  FROM corners p JOIN corners q ON q.mmsi = p.mmsi AND q.ts = p.ts AND q.n = (p.n + 1) % 4
), facing AS (
  SELECT mmsi_a, mmsi_b, ts_a, ts_b, e.mmsi, e.n, dx, dy, c.x - e.x AS px, c.y - e.y AS py,
    greatest(0, least(1, (px * dx + py * dy) / (dx * dx + dy * dy))) AS along
  FROM (
    SELECT *, unnest([mmsi_a, mmsi_b]) AS own, unnest([ts_a, ts_b]) AS own_ts,
      unnest([mmsi_b, mmsi_a]) AS other, unnest([ts_b, ts_a]) AS other_ts
    FROM encounter_pairs)
  JOIN edges e ON e.mmsi = own AND e.ts = own_ts
  JOIN corners c ON c.mmsi = other AND c.ts = other_ts
), clearances AS (
  SELECT mmsi_a, mmsi_b, ts_a, ts_b, if(bool_or(separates), round(min(metres), 3), 0) AS clearance_m
  FROM (
    SELECT mmsi_a, mmsi_b, ts_a, ts_b, mmsi, n, bool_and(dx * py - dy * px < 0) AS separates,
      min(sqrt(pow(px - along * dx, 2) + pow(py - along * dy, 2))) AS metres
    FROM facing GROUP BY ALL)
  GROUP BY ALL
)
SELECT mmsi_a, mmsi_b, ts_a, ts_b, a.to_bow + a.to_stern AS length_a_m, b.to_bow + b.to_stern AS length_b_m, clearance_m
FROM encounter_pairs
LEFT JOIN clearances USING (mmsi_a, mmsi_b, ts_a, ts_b)
LEFT JOIN hulls a ON a.mmsi = mmsi_a AND a.ts = ts_a
LEFT JOIN hulls b ON b.mmsi = mmsi_b AND b.ts = ts_b
