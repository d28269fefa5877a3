SELECT candidate_id, mmsi || ' - ' || coalesce(nullif(vessel_name, ''), 'UNKNOWN') AS label, mmsi,
  count(*) AS n_points,
  min(ts) AS first_ts, arg_min(latitude, ts) AS first_lat, arg_min(longitude, ts) AS first_lon,
  max(ts) AS last_ts, arg_max(latitude, ts) AS last_lat, arg_max(longitude, ts) AS last_lon
FROM candidate_trajectories
GROUP BY ALL
