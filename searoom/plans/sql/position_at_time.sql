WITH located AS (
  SELECT request_id, p.latitude AS lat1, p.longitude AS lon1, n.latitude AS lat2, n.longitude AS lon2,
    (epoch(event_ts) - epoch(p.ts))::BIGINT AS age, age / n.dt AS part
  FROM track_requests r
  ASOF LEFT JOIN segmented_fixes p ON r.mmsi = p.mmsi AND r.event_ts >= p.ts
  LEFT JOIN segmented_fixes n ON n.mmsi = p.mmsi AND n.fix_no = p.fix_no + 1 AND NOT n.opens
)
SELECT request_id,
  CASE WHEN age IS NULL THEN 'none' WHEN age = 0 THEN 'reported'
    WHEN part IS NOT NULL THEN 'interpolated' ELSE 'last_known' END AS basis,
  if(basis = 'interpolated', lat1 + (lat2 - lat1) * part, lat1) AS latitude,
  if(basis = 'interpolated', (lon1 + ((lon2 - lon1 + 540) % 360 - 180) * part + 540) % 360 - 180, lon1) AS longitude,
  age AS age_seconds
FROM located
