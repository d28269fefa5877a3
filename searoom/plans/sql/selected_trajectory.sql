SELECT p.mmsi, p.vessel_name, p.ts, p.latitude, p.longitude, p.sog, p.cog
FROM selected_event e
JOIN moving_points p ON p.mmsi IN (e.mmsi_a, e.mmsi_b) AND abs(epoch(p.ts) - epoch(e.event_timestamp)) <= 600
