WITH prompt AS (
  SELECT * FROM ais_reports WHERE epoch(received_at) - epoch(ts) <= 3600
), earlier AS (
  WITH ais_reports AS (SELECT * FROM prompt) SELECT * FROM ({encounter_pairs})
)
SELECT mmsi_a, mmsi_b, ts_a, ts_b,
  CASE WHEN o.separation_m IS NULL THEN 'added' WHEN n.separation_m IS NULL THEN 'removed'
    ELSE 'changed' END AS change_kind,
  o.separation_m AS separation_before_m, n.separation_m AS separation_after_m
FROM earlier o FULL JOIN encounter_pairs n USING (mmsi_a, mmsi_b, ts_a, ts_b)
WHERE (o.name_a, o.name_b, o.lat_a, o.lon_a, o.lat_b, o.lon_b, o.sog_a, o.sog_b, o.cog_a, o.cog_b)
  IS DISTINCT FROM (n.name_a, n.name_b, n.lat_a, n.lon_a, n.lat_b, n.lon_b, n.sog_a, n.sog_b, n.cog_a, n.cog_b)
