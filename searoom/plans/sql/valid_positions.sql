SELECT ts, mmsi, latitude, longitude, nav_status, sog, cog, heading, vessel_name, ship_type
FROM ais_reports
WHERE ts >= TIMESTAMPTZ '2021-12-01 00:00:00+00' AND ts < TIMESTAMPTZ '2022-01-01 00:00:00+00'
  AND mmsi IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
