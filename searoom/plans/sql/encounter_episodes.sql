SELECT mmsi_a, mmsi_b, start_ts, end_ts, n_pairs, event_timestamp AS closest_ts, separation_m AS min_separation_m,
  event_latitude AS latitude, event_longitude AS longitude
FROM episode_closest_pairs
