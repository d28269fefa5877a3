SELECT zone_id, zone_kind, mmsi, min(ts) AS entered_ts, max(ts) AS left_ts, count(*) AS n_fixes
FROM (
  SELECT *, fix_no - row_number() OVER (PARTITION BY zone_id, mmsi ORDER BY ts) AS run
  FROM segmented_fixes JOIN places_in_zones USING (latitude, longitude))
GROUP BY zone_id, zone_kind, mmsi, segment_start, run
