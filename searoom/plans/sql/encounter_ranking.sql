SELECT row_number() OVER (
    ORDER BY round(separation_m, 3), time_gap_seconds, event_timestamp, mmsi_a, mmsi_b, ts_a, ts_b) AS place, *
FROM encounter_pairs
