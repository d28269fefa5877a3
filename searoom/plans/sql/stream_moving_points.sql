WITH ais_reports AS (SELECT * FROM on_time_reports)
SELECT mmsi, ts, latitude, longitude, sog, cog, dt_prev, step_km, implied_sog FROM ({moving_points})
