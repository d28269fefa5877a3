SELECT c.candidate_id, if(p.mmsi = c.mmsi_a, 'a', 'b') AS side,
  p.mmsi, p.vessel_name, p.ts, p.latitude, p.longitude, p.sog, p.cog,
  (epoch(p.ts) - epoch(c.event_timestamp))::BIGINT AS offset_seconds
FROM candidate_support c JOIN moving_points p ON p.mmsi IN (c.mmsi_a, c.mmsi_b)
WHERE c.supported AND abs(offset_seconds) <= 600
