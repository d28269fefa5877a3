SELECT mmsi, ts, latitude, longitude, sog, cog, nav_status, vessel_name
FROM valid_positions
QUALIFY row_number() OVER (
  PARTITION BY mmsi ORDER BY ts DESC, latitude, longitude, sog, nav_status, vessel_name, cog) = 1
