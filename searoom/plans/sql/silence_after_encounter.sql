SELECT mmsi_a, mmsi_b, start_ts, mmsi AS silent_mmsi, min_separation_m, gap_start, gap_end, gap_seconds
FROM encounter_episodes
JOIN reporting_gaps ON mmsi IN (mmsi_a, mmsi_b) AND epoch(gap_start) - epoch(closest_ts) BETWEEN 0 AND 120
