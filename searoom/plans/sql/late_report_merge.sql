SELECT ts, mmsi, latitude, longitude, nav_status, sog, cog, heading, vessel_name, ship_type,
  min(received_at) OVER copies AS first_received_at, max(received_at) OVER copies AS last_received_at
FROM ais_reports SEMI JOIN valid_positions USING (mmsi, ts, latitude, longitude)
WINDOW copies AS (PARTITION BY mmsi, ts, latitude, longitude)
QUALIFY row_number() OVER (copies ORDER BY sog, nav_status, vessel_name, cog, heading, ship_type) = 1
