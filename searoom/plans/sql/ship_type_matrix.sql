SELECT least(a.vessel_type, b.vessel_type) AS type_low, greatest(a.vessel_type, b.vessel_type) AS type_high,
  count(*) AS n_episodes, count(DISTINCT (mmsi_a, mmsi_b)) AS n_vessel_pairs,
  len(list_distinct(list(mmsi_a) || list(mmsi_b))) AS n_vessels, median(min_separation_m) AS median_separation_m
FROM encounter_episodes JOIN vessel_directory a ON a.mmsi = mmsi_a JOIN vessel_directory b ON b.mmsi = mmsi_b
GROUP BY ALL
