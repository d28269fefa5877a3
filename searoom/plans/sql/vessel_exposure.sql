WITH sailed AS (
  SELECT mmsi, sum(if(dt_prev <= 1800, step_km, 0)) / 1.852 AS distance_nm,
    sum(if(dt_prev <= 1800, dt_prev, 0)) / 3600 AS hours_moving
  FROM moving_points
  GROUP BY mmsi
)
SELECT mmsi, distance_nm, hours_moving, count(start_ts) AS n_episodes,
  count(DISTINCT if(mmsi = mmsi_a, mmsi_b, mmsi_a)) AS n_partners, min(min_separation_m) AS min_separation_m,
  100 * n_episodes / nullif(distance_nm, 0) AS episodes_per_100_nm
FROM sailed LEFT JOIN encounter_episodes ON mmsi IN (mmsi_a, mmsi_b)
GROUP BY mmsi, distance_nm, hours_moving
