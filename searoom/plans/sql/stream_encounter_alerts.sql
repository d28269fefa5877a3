WITH ais_reports AS (SELECT * FROM on_time_reports)
SELECT mmsi_a, mmsi_b, ts_a, ts_b, event_timestamp, event_latitude, event_longitude, time_gap_seconds, separation_m
FROM ({encounter_pairs})
