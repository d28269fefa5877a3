WITH ais_reports AS (SELECT * FROM archive_reports)
SELECT * EXCLUDE (line_id) FROM archive_reports SEMI JOIN ({area_points}) USING (mmsi, ts, latitude, longitude)
